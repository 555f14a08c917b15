"""Hard negatives for contrastive training: near misses of another label, found with cover trees.

An anchor's positives are the rows of its own label with the largest inner
products.  The negatives of a positive are the best rows of another label
whose score lies in a window below the positive's: close enough to teach
something, not so close that the label is in doubt.

Candidates are dealt into blocks of bounded size, and each block is searched
through a cover tree.  A further coordinate gives all candidates of a block the
same length, so that the largest inner product is the smallest angle.  Each
node covers its rows with a centre and a radius, which bound the scores of all
of them.  The search opens the node with the largest bound first, leaves out
nodes that lie outside an anchor's windows or below the best rows found, and
computes the scores in the leaves exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.session import stage_table

BLOCK_VALUES = 1 << 20       # vector components that a task holds of candidates, and of anchors
TASK_ROWS = 1_000            # blocks are not cut smaller than this to occupy more cores
LEAF_ROWS = 256
FANOUT = 32                  # children of a node; rows that they do not cover stay in leaves of their own
SHRINK = 1.4                 # a node's radius over its children's
EXACT = 2.0 ** 53            # whole numbers below it are exact as doubles
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A centre, the radius that covers its rows, and either children or rows of a leaf."""

    centre: np.ndarray
    radius: float
    children: list[Node]
    rows: np.ndarray | None = None


def cover_tree(points: np.ndarray) -> Node:
    """A cover tree over the rows of ``points``."""
    def leaf(centre: np.ndarray, rows: np.ndarray, far: np.ndarray) -> Node:
        return Node(centre, float(far.max()), [], rows)

    def grow(centre: np.ndarray, rows: np.ndarray, far: np.ndarray) -> Node:
        radius, children = float(far.max()), []
        if len(rows) <= LEAF_ROWS:
            return leaf(centre, rows, far)
        while radius and len(rows) and len(children) < FANOUT:
            middle = points[rows[0]]
            away = np.linalg.norm(points[rows] - middle, axis=1)
            near = away <= radius / SHRINK
            children.append(grow(middle, rows[near], away[near]))
            rows, far = rows[~near], far[~near]
        children += [leaf(centre, rows[i:i + LEAF_ROWS], far[i:i + LEAF_ROWS]) for i in range(0, len(rows), LEAF_ROWS)]
        return Node(centre, radius, children)

    return grow(points[0], np.arange(len(points)), np.linalg.norm(points - points[0], axis=1))


def augmented(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate, which makes all of them as long as the longest."""
    squares = (vectors ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)])


def score_bounds(anchors: np.ndarray, node: Node) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row below ``node``."""
    length, size = np.linalg.norm(node.centre), np.linalg.norm(anchors, axis=1)
    most = size * length
    with np.errstate(invalid="ignore", divide="ignore"):
        angle = np.arccos(np.clip(np.nan_to_num(anchors @ node.centre[:-1] / most), -1, 1))
    spread = 2 * math.asin(min(1.0, node.radius / (2 * length))) if length else 0.0
    slack = 1 + 1e-6 * most                                    # more than rounding can amount to
    return (most * np.cos(np.minimum(angle + spread, math.pi)) - slack, most * np.cos(np.maximum(angle - spread, 0)) + slack)


def best_in_windows(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and window the ``k`` best rows with a score from ``low`` to ``high``: scores and ids.

    ``low`` and ``high`` have a row for each anchor and a column for each
    window.  ``allowed(a, r)`` tells which of the rows ``r`` the anchors ``a``
    may find.  Equal scores go by ascending id.  Places without a row hold
    ``NONE`` as score.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    longest = [math.sqrt((m ** 2).sum(axis=1).max(initial=0)) for m in (anchors, vectors)]
    kind = np.float64 if longest[0] * longest[1] < EXACT else np.int64
    left, right = anchors.astype(kind), vectors.astype(kind)
    scores = np.full((*low.shape, k), NONE)
    found = np.zeros((*low.shape, k), dtype=np.int64)

    def open_(node: Node, waiting: np.ndarray) -> None:
        least, greatest = score_bounds(anchors[waiting], node)
        inside = (greatest[:, None] >= np.maximum(low[waiting], scores[waiting, :, -1])) & (least[:, None] <= high[waiting])
        waiting, greatest = waiting[inside.any(axis=1)], greatest[inside.any(axis=1)]
        if len(waiting):
            heapq.heappush(queue, (-float(greatest.max()), len(nodes), waiting))
            nodes.append(node)

    def verify(rows: np.ndarray, waiting: np.ndarray) -> None:
        rows = np.sort(rows)
        exact = (left[waiting] @ right[rows].T).astype(np.int64)
        may = allowed(waiting, order[rows])
        for w in range(low.shape[1]):
            open_scores = np.where(may & (exact >= low[waiting, w, None]) & (exact <= high[waiting, w, None]), exact, NONE)
            hits = np.flatnonzero((open_scores > NONE).any(axis=1))
            if not len(hits):
                continue
            open_scores, at, each = open_scores[hits], waiting[hits], np.arange(len(hits))
            new, new_ids = [scores[at, w]], [found[at, w]]
            for _ in range(min(k, len(rows))):
                place = open_scores.argmax(axis=1)              # of equal ones the first, which has the least id
                new.append(open_scores[each, place][:, None])
                new_ids.append(ids[rows[place]][:, None])
                open_scores[each, place] = NONE
            all_scores, all_ids = np.hstack(new), np.hstack(new_ids)
            by_score = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            scores[at, w] = np.take_along_axis(all_scores, by_score, axis=1)
            found[at, w] = np.take_along_axis(all_ids, by_score, axis=1)

    queue: list[tuple[float, int, np.ndarray]] = []
    nodes: list[Node] = []
    open_(cover_tree(augmented(vectors)), np.arange(len(anchors)))
    while queue:
        _, number, waiting = heapq.heappop(queue)
        node = nodes[number]
        if node.rows is not None:
            verify(node.rows, waiting)
        for child in node.children:
            open_(child, waiting)
    return scores, found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix; short rows are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one block of candidates for one block of anchors."""
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("anchor", "window", "id", "score")})
        width = max(int(c.combine_chunks().value_lengths().to_numpy().max()) for c in (rows.column("vector"), anchors.column("asked")))
        column = lambda table, name: table.column(name).to_numpy()
        label, own = column(rows, "label"), column(anchors, "own_label")
        ids, self_ids = column(rows, "id"), column(anchors, "own_id")
        low, high = (np.stack(column(anchors, n)) for n in ("low", "high"))

        def allowed(a: np.ndarray, r: np.ndarray) -> np.ndarray:
            same = own[a, None] == label[None, r]
            return same & (self_ids[a, None] != ids[None, r]) if same_label else ~same

        scores, found = best_in_windows(_matrix(anchors.column("asked"), width), low, high,
                                        _matrix(rows.column("vector"), width), ids, allowed, k)
        anchor, window, place = np.nonzero(scores > NONE)
        return pa.table({"anchor": column(anchors, "anchor")[anchor], "window": window.astype(np.int64),
                         "id": found[anchor, window, place], "score": scores[anchor, window, place]})
    return run


def _best(candidates: DataFrame, anchors: DataFrame, blocks: int, chunks: int, same_label: bool, k: int) -> DataFrame:
    """``anchor``, ``window``, ``id``, ``score``, ``rank``: the ``k`` best candidates in each anchor's windows."""
    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = candidates.withColumn("chunk", numbers(chunks)).groupBy("block", "chunk")
    asked = anchors.withColumn("block", numbers(blocks)).groupBy("block", "chunk")
    found = rows.cogroup(asked).applyInArrow(_search(same_label, k), "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
         scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for the rows where ``is_anchor`` holds.

    Components are scaled and rounded down to whole numbers, so that scores
    (inner products) are exact.  Each anchor has the ``positives`` best other
    rows of its label; each of these the ``negatives`` best rows of other
    labels whose score is from ``window[0]`` to ``window[1]`` percent of the
    positive's.  Equal scores go by ascending id.  Returns one row per
    negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part.  A short vector counts as filled up with zeros.
    Rows with the anchor's own id are not its positives; of several anchors
    with one id each has its own results.  A positive without negatives gives
    no row, an empty table none at all.  Other columns are ignored.
    """
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    clean = stage_table(
        rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad)
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"),
                F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row")), "vectors")
    n, values, asking = clean.agg(F.count(F.lit(1)), F.sum(F.size("vector")), F.sum(F.when(F.col("asks"), F.size("vector")))).first()
    cores = clean.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-(values or 0) // BLOCK_VALUES), min(cores, n // TASK_ROWS))
    chunks = max(1, -(-(asking or 0) // BLOCK_VALUES))
    dealt = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    candidates = clean.select("id", "label", "vector", dealt(blocks).alias("block"))
    anchors = clean.filter("asks").select(F.col("row").alias("anchor"), F.col("id").alias("own_id"), F.col("label").alias("own_label"),
                                           F.col("vector").alias("asked"), dealt(chunks).alias("chunk"))

    limits = [F.array(F.lit(value).cast("long")).alias(name) for name, value in (("low", NONE + 1), ("high", -NONE - 1))]
    found = stage_table(_best(candidates, anchors.select("*", *limits), blocks, chunks, True, positives), "positives")
    # the whole scores s with window[0] * positive <= 100 * s <= window[1] * positive
    hundredth = lambda value: F.expr(f"({value} - pmod({value}, 100)) div 100")
    bounds = found.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
        "rank", hundredth(f"({window[0]} * score + 99)").alias("low"), hundredth(f"({window[1]} * score)").alias("high")))).alias("w"))
    filled = lambda name, value: F.concat(F.col(f"w.{name}"), F.array_repeat(F.lit(value).cast("long"), F.lit(positives) - F.size("w"))).alias(name)
    asked = anchors.join(bounds, "anchor").select(*anchors.columns, filled("low", 1), filled("high", 0))
    near = _best(candidates, asked, blocks, chunks, False, negatives)
    pairs = found.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (near.join(pairs, ["anchor", "window"]).join(anchors.select("anchor", F.col("own_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
