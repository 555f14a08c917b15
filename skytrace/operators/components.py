"""Connected components of a graph held as a DataFrame of edges.

The graph is rewritten by alternating two steps until it stops changing:
every node hands its larger neighbours to the least node it knows (large
star), then its smaller ones (small star).  Components keep their nodes
throughout and end as stars around their least node, after a number of
rounds that grows with the logarithm of the longest chain, not its length.
Minima combine before the shuffle and joins have one row per node on one
side, so a node with very many neighbours can be split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.session import stage_table


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(least, "a").filter("b != m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every node with a link to another node to the least node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, self-links and nulls do not matter.  Returns ``id`` and ``root``
    for each linked node other than the root itself.  Loops until the edges
    no longer change.
    """
    edges = stage_table(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    seen = _digest(edges)
    while seen[0]:
        edges = stage_table(_small_star(_large_star(edges)), "links")
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
