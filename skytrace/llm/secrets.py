"""Secrets in texts, found through an inverted index of trigrams.

A text can only match a rule's pattern if it holds certain trigrams: for
``(secret|token)=`` those of "secret=" or those of "token=".  These Boolean
queries are derived from the patterns.  The index lists, for every trigram that
a query names, the texts that hold it; intersecting the lists leaves the few
texts whose patterns are worth running.  A rule without mandatory trigrams, as
for long hexadecimal numbers, is run on every text.

All steps on texts are DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as kind
from re import _parser as parser            # patterns as parsed by Python, which reads these rules as Java does

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.session import stage_table

MOST_STRINGS = 64            # alternatives of a part of a pattern that are followed at once


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of ``pattern`` counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Assigned values, access key ids and long hexadecimal numbers.
GENERAL_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _strings(part: tuple) -> set[str] | None:
    """All strings, in lower case, that a part of a pattern matches; None if they are too many to follow."""
    op, value = part
    if op is kind.LITERAL:
        return {chr(value).lower()}
    if op is kind.AT:
        return {""}
    if op is kind.IN:
        found = set()
        for inner, v in value:
            if inner is kind.LITERAL:
                found.add(chr(v).lower())
            elif inner is kind.RANGE and v[1] - v[0] < MOST_STRINGS:
                found |= {chr(c).lower() for c in range(v[0], v[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None
    if op is kind.SUBPATTERN:
        return _all_strings(value[-1])
    if op is kind.BRANCH:
        branches = [_all_strings(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if op is kind.MAX_REPEAT and value[1] == 1:
        inner = _all_strings(value[2])
        return None if inner is None else inner | {""}
    return None


def _all_strings(parts: list[tuple]) -> set[str] | None:
    found = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, all of one of which are in every match; empty if nothing is mandatory."""
    clauses, held = {frozenset()}, {""}

    def required() -> set[frozenset[str]]:
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in held}
        return clauses if frozenset() in options else {a | b for a, b in product(clauses, options)}

    for part in parser.parse(pattern):
        more = _strings(part)
        if more is None or len(held) * len(more) > MOST_STRINGS:
            clauses, held = required(), more or {""}
        else:
            held = {a + b for a, b in product(held, more)}
    clauses = required()
    return [] if frozenset() in clauses else sorted(clauses, key=sorted)


def candidate_rules(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key``, ``rules``: the rules whose trigram queries the texts of a key fulfil; ``texts`` has ``key`` and ``text``."""
    clauses = [(rule.kind, f"{rule.kind}{n}", trigram, len(clause))
               for rule in rules for n, clause in enumerate(trigram_query(rule.pattern)) for trigram in sorted(clause)]
    trigrams = sorted({c[2] for c in clauses})
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams), F.lit(None).cast("string")))
    index = stage_table(texts.select("key", F.lower("text").alias("lowered")).select("key", F.explode(held).alias("trigram"))
                        .distinct(), "trigram-index")
    asked = texts.sparkSession.createDataFrame(clauses, "rule string, clause string, trigram string, size int")
    return (index.join(F.broadcast(asked), "trigram").groupBy("key", "rule", "clause", "size")
            .agg(F.count(F.lit(1)).alias("n")).filter("n = size")
            .groupBy("key").agg(F.collect_set("rule").alias("rules")))


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Array of ``start``, ``number``, ``end`` for each match that counts; places are characters, the end excluded."""
    between, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(F.transform(F.slice(between, 1, F.size(found)), F.length).alias("before"),
                         F.transform(found, F.length).alias("size"), F.transform(checked, F.length).alias("checked"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), (start + part["size"]).alias("end"))
        return F.struct((start + part["size"]).alias("at"),
                        F.when(part["checked"] >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.lit(0).alias("at"), F.array().cast("array<struct<start: int, number: int, end: int>>").alias("spans")
    return F.aggregate(parts, F.struct(*none), step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = GENERAL_RULES + FORMAT_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """All matches of the rules in each text.

    Returns one row per input row: ``id_col`` and ``spans``, an array of
    ``kind``, ``start`` and ``end``, ordered by start and then as the rules are
    listed.  Matches of one rule do not overlap, those of several may.  Null
    texts count as empty.  Repeated ids and rows are searched each for itself.
    Other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    # texts that share a key by chance only have each other's patterns run as well
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    rows = rows.join(candidate_rules(rows.select("key", "text"), rules), "key", "left")
    none = F.array().cast("array<struct<start: int, number: int, end: int>>")
    found = []
    for number, rule in enumerate(rules):
        runs = F.array_contains("rules", rule.kind) if trigram_query(rule.pattern) else F.rlike("text", F.lit(rule.pattern))
        found.append(F.when(runs, matches(F.col("text"), rule, number)).otherwise(none))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return (rows.select("id", F.array_sort(F.concat(*found)).alias("spans"))
            .select(F.col("id").alias(id_col), F.transform("spans", lambda s: F.struct(
                F.get(kinds, s["number"]).alias("kind"), s["start"], s["end"])).alias("spans")))
