"""URL filtering by rules, extended over the host link graph.

Rules allow or block a host with its subdomains and a start of the path.  What
no rule decides is decided by the company a host keeps: trust flows from hosts
whose pages the rules mostly allow along their links, distrust flows from
mostly blocked hosts against the links, to those who link to them.  Both are
personalised PageRanks; a host is blocked where distrust outweighs trust.

Everything is a DataFrame expression, join or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.session import stage_table

DAMPING = 0.85
TOLERANCE = 1e-3             # largest change of any host's rank at which the iteration ends, in shares of what a seed starts with
SEED_SHARE = 0.5             # of a host's pages must be allowed (blocked) for a trusted (distrusted) seed
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without it."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the path starts with its own.  Both are null without a
    fitting rule.  Repeated pairs of host and path get one answer each.
    """
    places = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("_on"), F.col("path").alias("_under"), F.col("verdict").alias("_verdict"))
    found = (places.withColumn("_on", F.explode(suffixes)).join(named, "_on")
             .filter(F.startswith("path", "_under"))
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length(F.concat("_on", "_under")).alias("size"),
                                 F.concat("_on", "_under").alias("rule"), F.col("_verdict").alias("verdict"))).alias("_best")))
    return (urls.join(found, ["host", "path"], "left")
            .select(urls["*"], F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("rule_verdict")))


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """``source``, ``target``, ``weight``: each host's links to other hosts, as shares of all of them."""
    targets = F.explode(F.regexp_extract_all(html_col, F.lit(LINK), 1))
    links = (pages.select(F.col("host").alias("source"), targets.alias("_url"))
             .select("source", host_of(F.regexp_replace("_url", r"^//", "http://")).alias("target"))
             .filter("source != target and source != '' and target != ''")
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    return links.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def personalised_rank(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``rank``: where walks are that start at a random seed and end at any step with probability 1 - DAMPING.

    ``edges`` has ``source``, ``target`` and ``weight``, the weights of a
    source adding up to 1 at most; ``seeds`` has ``host``.  How far a seed's
    rank travels does not depend on the number of seeds.  Without seeds there
    are no rows.
    """
    count = seeds.count()
    ranks = stage_table(seeds.select("host", F.lit((1 - DAMPING) / max(count, 1)).alias("seed"))
                        .withColumn("rank", F.col("seed")), "ranks")
    change, least = float(count > 0), TOLERANCE * (1 - DAMPING) / max(count, 1)
    while change > least:
        flow = (edges.join(ranks, edges.source == ranks.host).groupBy(F.col("target").alias("host"))
                .agg(F.sum(DAMPING * F.col("weight") * F.col("rank")).alias("flow")))
        seed, old = F.coalesce("seed", F.lit(0.0)), F.coalesce("rank", F.lit(0.0))
        new = seed + F.coalesce("flow", F.lit(0.0))
        ranks = stage_table(ranks.join(flow, "host", "full").select(
            "host", seed.alias("seed"), new.alias("rank"), F.abs(new - old).alias("change")), "ranks")
        change = ranks.agg(F.max("change")).first()[0]
        ranks = ranks.drop("change")
    return ranks.select("host", "rank")


def host_verdicts(judged: DataFrame, edges: DataFrame) -> DataFrame:
    """``host``, ``trust``, ``distrust``, ``host_verdict`` for every host that a seed reaches."""
    share = {v: F.avg((F.coalesce("rule_verdict", F.lit("")) == v).cast("int")) for v in ("allow", "block")}
    hosts = stage_table(judged.filter("host != ''").groupBy("host")
                        .agg(share["allow"].alias("allowed"), share["block"].alias("blocked")), "host-shares")
    trust = personalised_rank(edges, hosts.filter(F.col("allowed") > SEED_SHARE).select("host"))
    against = (edges.groupBy("target").agg(F.sum("weight").alias("total")).join(edges, "target")
               .select(F.col("target").alias("source"), F.col("source").alias("target"),
                       (F.col("weight") / F.col("total")).alias("weight")))
    distrust = personalised_rank(against, hosts.filter(F.col("blocked") > SEED_SHARE).select("host"))
    return (trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
            .select("host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
            .withColumn("host_verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Allow or block every page.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule``
    (the deciding rule, or null), ``verdict``, and the host's ``trust`` and
    ``distrust``.  Pages without a usable URL have an empty host and are
    allowed, as are hosts that no seed reaches.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("_id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    judged = stage_table(match_rules(rows, rules), "judged-urls")
    edges = stage_table(host_links(pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("_html")),
                                   "_html"), "host-links")
    return (judged.join(host_verdicts(judged, edges), "host", "left")
            .select(F.col("_id").alias(id_col), "host", "path", "rule",
                    F.coalesce("rule_verdict", "host_verdict", F.lit("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
