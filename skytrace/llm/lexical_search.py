"""Ranked lexical search: the best documents of each item by weighted terms, found with two trees.

Items and documents are vectors over the items' terms: an item holds the
weight of each of its terms, a document how strongly it shows the term.  A
score is their inner product.  Both are grouped with others like them, groups
of groups included, and each group holds the largest value of every term below
it.  So the product of two groups bounds the scores of all pairs between them,
and pairs of groups that cannot reach the weakest of the best documents kept
for any of the items are left out together.  The result is exact.

The documents are read twice: to count the terms, and to search.  Items, of
which each task needs all, are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.text import each_utf8, utf8

ITEM_BYTES = 400_000         # text of the items that are searched for together
HELD_VALUES = 1 << 22        # values of a group of documents that a task holds
FANOUT = 8                   # members of a group
SAMPLED = 1 / 64             # share of documents searched first, which bounds what the others must reach
SATURATION = 12              # a document's length counts this much against a repeated term
EXACT = 2 ** 53

# Letters and digits of ASCII in lower case and all bytes above; the rest separates terms.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text: longest runs of ASCII letters, digits and non-ASCII characters; only A-Z is lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class ItemTree:
    """Items and their groups, the items first: the terms of each with their greatest weights, and its members.

    ``number`` numbers the terms.  An item's members are empty; ``items``
    holds the items below each group, and an item itself.
    """

    number: dict[bytes, int]
    columns: list[np.ndarray]
    weights: list[np.ndarray]
    members: list[list[int]]
    items: list[np.ndarray]
    roots: list[int]
    count: int

    @classmethod
    def build(cls, texts: list[bytes | None], number: dict[bytes, int], weight: np.ndarray) -> ItemTree:
        columns, weights = [], []
        for text in texts:
            found = Counter(number[t] for t in terms(text))
            columns.append(np.array(sorted(found), dtype=np.int64))
            weights.append(np.array([found[c] for c in sorted(found)], dtype=np.int64) * weight[columns[-1]])
        # items that share their heaviest terms lie next to each other
        heaviest = [tuple(c[np.argsort(-w, kind="stable")]) for c, w in zip(columns, weights)]
        level = sorted(range(len(texts)), key=heaviest.__getitem__)
        members: list[list[int]] = [[] for _ in texts]
        items = [np.array([i]) for i in range(len(texts))]
        while len(level) > FANOUT:
            groups = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
            level = []
            for group in groups:
                all_columns = np.concatenate([columns[i] for i in group])
                all_weights = np.concatenate([weights[i] for i in group])
                order = np.lexsort((-all_weights, all_columns))
                kept, first = np.unique(all_columns[order], return_index=True)
                level.append(len(columns))
                columns.append(kept)
                weights.append(all_weights[order][first])
                members.append(group)
                items.append(np.concatenate([items[i] for i in group]))
        return cls(number, columns, weights, members, items, level, len(texts))


class Best:
    """The best documents found so far for each item; scores below ``least`` do not count."""

    def __init__(self, least: np.ndarray, k: int) -> None:
        self.k, self.least = k, np.maximum(least, 1)
        self.scores = [np.zeros(0, dtype=np.int64) for _ in least]
        self.ids = [np.zeros(0, dtype=np.int64) for _ in least]

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores[item], scores], np.r_[self.ids[item], ids]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[item] = max(self.least[item], scores[order[-1]])


def search_group(tree: ItemTree, values: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Compare documents with all items; ``values`` has a row for each document and a column for each term."""
    leaning = np.column_stack([values[:, tree.columns[r]] @ tree.weights[r] for r in tree.roots])
    order = np.lexsort((leaning.max(axis=1), leaning.argmax(axis=1)))        # documents like each other lie together
    levels, ids = [values[order]], ids[order]
    while len(levels[-1]) > FANOUT:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))

    # A stack, not an inner function that calls itself: such a function is a reference cycle, which would
    # hold each group's values until Python looks for cycles, and it seldom does among so few objects.
    open_nodes = [(root, len(levels) - 1, np.arange(len(levels[-1]))) for root in reversed(tree.roots)]
    while open_nodes:
        node, level, rows = open_nodes.pop()
        bound = levels[level][rows[:, None], tree.columns[node]] @ tree.weights[node].astype(values.dtype)
        reached = bound >= best.least[tree.items[node]].min()
        rows = rows[reached]
        if not len(rows):
            continue
        if not level and not tree.members[node]:
            best.add(node, bound[reached].astype(np.int64), ids[rows])
            continue
        if level:
            below = (rows[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            level, rows = level - 1, below[below < len(levels[level - 1])]
        open_nodes += [(member, level, rows) for member in reversed(tree.members[node] or [node])]


def count_terms(docs: DataFrame, text_col: str, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each numbered term the documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding, filled, total = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in each_utf8(batch.column(0)):
                found = terms(text)
                filled, total = filled + bool(found), total + len(found)
                holding.update(known.keys() & set(found))
        places = [-2, -1, *(known[t] for t in holding)]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array([filled, total, *holding.values()], pa.int64())],
                                         names=["term", "n"])

    counts = {r.term: r.n for r in docs.select(text_col).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(number))], dtype=np.int64)


def _search(docs: DataFrame, tree: ItemTree, n_docs: int, n_terms: int, least: np.ndarray, k: int) -> DataFrame:
    """``item`` (its place), ``doc_id``, ``score``: the best documents of each task; ``docs`` has an id and a text."""
    shared = docs.sparkSession.sparkContext.broadcast((tree, least))
    highest = max((int(w.sum()) for w in tree.weights), default=0) * 1_000_000
    kind = np.float64 if highest < EXACT else np.int64             # products of doubles are faster, and exact here

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, least = shared.value
        best, width = Best(least.copy(), k), max(len(tree.number), 1)
        rows = max(1, min(FANOUT ** 3, HELD_VALUES // width))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                keys, lengths = [], []
                for i, text in enumerate(utf8(part.column(1))):
                    found = terms(text)
                    lengths.append(75 + 25 * len(found) * n_docs // n_terms)
                    keys.append(i * width + np.array([tree.number[t] for t in found if t in tree.number], dtype=np.int64))
                key, times = np.unique(np.concatenate(keys), return_counts=True)
                values = np.zeros((part.num_rows, width), dtype=kind)
                against = 1000 * times + SATURATION * np.array(lengths, dtype=np.int64)[key // width]
                values.ravel()[key] = 1_000_000_000 * times // against
                search_group(tree, values, part.column(0).to_numpy(), best)
        sizes = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            names=["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id", item_text: str = "text",
                   doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts less in a long
    document.  Equal scores go by ascending id.  Null and empty texts have no
    terms, so such items have no rows.  Of repeated item ids each has its own
    rows, of repeated document ids each document its own rank.  Documents
    without an id count as documents but are never found.  Other columns are
    ignored.  Document ids are whole numbers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(doc_text).alias("_text"))
    named = texts.filter("_id is not null")
    asked = items.select(F.col(item_id).alias("_item"), F.col(item_text).alias("_text")).filter("_text is not null")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]
    blocks, found = max(1, math.ceil(size / ITEM_BYTES)), []
    best_first = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    for block in range(blocks):
        held = asked.filter(F.pmod(F.xxhash64("_text", "_item"), F.lit(blocks)) == block).toArrow()
        item_texts = utf8(held.column("_text").combine_chunks())
        number = {t: i for i, t in enumerate(sorted({t for text in item_texts for t in terms(text)}))}
        if not number:
            continue
        n_docs, n_terms, holding = count_terms(texts, "_text", number)
        if not n_terms:
            continue
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()])
        tree = ItemTree.build(item_texts, number, weight)
        first = (_search(named.sample(SAMPLED, seed=1), tree, n_docs, n_terms, np.zeros(tree.count, dtype=np.int64), k)
                 .withColumn("block", F.lit(block)).withColumn("place", F.row_number().over(best_first)).filter(F.col("place") == k).collect())
        least = np.zeros(tree.count, dtype=np.int64)
        for row in first:
            least[row.item] = row.score
        names = spark.createDataFrame(pa.table({"item": np.arange(tree.count), "item_id": held.column("_item")}))
        found.append(_search(named, tree, n_docs, n_terms, least, k).withColumn("block", F.lit(block)).join(F.broadcast(names), "item"))
    if not found:
        return asked.select(F.col("_item").alias(item_id), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return (rows.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select(F.col("item_id").alias(item_id), "rank", "doc_id", "score"))
