"""Language-model scoring by prediction by partial matching (PPM).

The model predicts each byte of the running text from the five bytes before
it, across words.  It looks up how often each byte followed that context in the
training texts, and escapes to the next shorter context if this one never did;
bytes that the longer context had seen are excluded then.  Counts turn into
probabilities by method D: a byte seen n times of N gets (2n - 1) / 2N, an
escape from a context with d different bytes d / 2N.

A prediction depends on six bytes only, the window.  So each distinct window
of the corpus is scored once, and a text's score is a sum over its windows.

What every task needs has a fixed size: the most frequent contexts, windows
and words are looked up in memory, all others by joins.  These sizes only
affect speed, as both ways give the same scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.text import slices, utf8
from skytrace.session import stage_table

MAX_ORDER = 5
HELD_PAIRS = 2_000_000       # pairs of context and byte, and windows, that every task holds
HELD_WORDS = 200_000
TASK_WORDS = 400_000         # distinct words a task counts before it passes them on
BUFFERED = 1 << 22           # windows that a task holds before it adds them up
END = b"\n"                  # the token after the last word; no word contains it
ALPHABET = 256
PRIOR = 0.1                  # added to each word's count in the unigram score


def words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased: runs without ASCII white space."""
    return (text or b"").lower().split()


def windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``MAX_ORDER`` bytes before it, packed into one number, and the text that it is in.

    A text is coded as its words with a space between them, then ``END``.  Its
    first byte follows the end of another text.
    """
    coded = [END * MAX_ORDER + b" ".join(own) + END for own in texts]
    raw = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.int64)
    sizes = np.array([len(c) for c in coded], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(np.arange(len(raw)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= MAX_ORDER)
    window = np.zeros(len(at), dtype=np.int64)
    for back in range(MAX_ORDER + 1):
        window |= raw[at - back] << 8 * back
    return window, owner[at]


def pair_keys(window: np.ndarray) -> Iterator[np.ndarray]:
    """The coded byte with its context, for every order from the longest down; keys of one context are neighbours."""
    for order in range(MAX_ORDER, -1, -1):
        yield window & ((1 << 8 * (order + 1)) - 1) | order << 8 * (MAX_ORDER + 1)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)


@dataclass
class Trie:
    """Context counts: ``pairs`` (context and byte) with ``counts``, and per context its totals.

    ``total`` and ``distinct`` are a context's sum and number of bytes;
    ``shared`` is the sum, in the next shorter context, over those bytes.
    """

    pairs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    shared: np.ndarray

    @classmethod
    def build(cls, pairs: np.ndarray, counts: np.ndarray) -> Trie:
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order].astype(np.float64)
        contexts, first, distinct = np.unique(pairs >> 8, return_index=True, return_counts=True)
        total = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
        level = pairs >> 8 * (MAX_ORDER + 1)
        shorter = level - 1 << 8 * (MAX_ORDER + 1) | pairs & (1 << 8 * level) - 1      # without the oldest byte
        deeper = np.flatnonzero(level > 0)
        below = np.zeros(len(pairs))
        below[deeper] = counts[np.searchsorted(pairs, shorter[deeper])]
        shared = np.add.reduceat(below, first) if len(first) else np.zeros(0)
        return cls(pairs, counts, contexts, total, distinct.astype(np.float64), shared)

    def score(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each window's byte, and whether the trie has all contexts that it depends on."""
        size = len(window)
        logs, coded, complete = np.zeros(size), np.zeros(size, dtype=bool), np.ones(size, dtype=bool)
        gone, seen = np.zeros(size), np.zeros(size)               # sum and number of excluded bytes
        for keys in pair_keys(window):
            at = np.flatnonzero(~coded)
            context, known = self._find(keys[at] >> 8)
            complete[at[~known]] = False
            at, context = at[known], context[known]
            fresh = self.distinct[context] - seen[at]             # bytes not seen in the longer context
            weight = 2 * (self.total[context] - gone[at])
            pair = np.minimum(np.searchsorted(self.pairs, keys[at]), len(self.pairs) - 1)
            hit = self.pairs[pair] == keys[at]
            logs[at[hit]] += np.log10((2 * self.counts[pair[hit]] - 1) / weight[hit])
            coded[at[hit]] = True
            escape = ~hit & (fresh > 0)
            logs[at[escape]] += np.log10(fresh[escape] / weight[escape])
            gone[at], seen[at] = self.shared[context], self.distinct[context]
        logs[~coded] -= np.log10(np.maximum(ALPHABET - seen[~coded], 1))
        return logs, complete

    def _find(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each context, and whether it is there at all."""
        if not len(self.contexts):
            return np.zeros(len(contexts), dtype=np.int64), np.zeros(len(contexts), dtype=bool)
        place = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        return place, self.contexts[place] == contexts

    def missing(self, window: np.ndarray) -> pa.ListArray:
        """For each window, its contexts that the trie does not have."""
        contexts = np.stack([keys >> 8 for keys in pair_keys(window)], axis=1)
        new = ~self._find(contexts.ravel())[1].reshape(contexts.shape)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(new.sum(axis=1))].astype(np.int32)), pa.array(contexts[new]))

    def extended(self, pairs: np.ndarray, counts: np.ndarray, window: np.ndarray) -> Trie:
        """A trie of further pairs and of those here that the windows may ask for."""
        asked = np.unique(np.concatenate([keys >> 8 for keys in pair_keys(window)]))
        own = np.repeat(np.isin(self.contexts, asked), self.distinct.astype(np.int64))
        pairs, first = np.unique(pairs, return_index=True)
        return Trie.build(np.r_[self.pairs[own], pairs], np.r_[self.counts[own], counts[first]])


def count_words(docs: DataFrame, training: str, text_col: str) -> DataFrame:
    """``word``, ``n``: how often each word, and the end token, occurs in training texts; 0 if only in others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, learn in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                if learn:
                    counts.update(words(text))
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys([*words(text), END], 0))
                if len(counts) > TASK_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["word", "n"])

    return (docs.select(text_col, training).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(weighted: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sums of ``n`` for each ``key`` of a task, of which it holds a bounded number."""
    packed = lambda key, n: pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["key", "n"])
    keys, counts = [], []
    for key, n in weighted:
        keys.append(key)
        counts.append(n)
        if sum(map(len, keys)) > BUFFERED:
            key, n = _summed(keys, counts)
            keys, counts = [key], [n]
            if len(key) > BUFFERED // 2:
                yield packed(key, n)
                keys, counts = [], []
    if keys:
        yield packed(*_summed(keys, counts))


def count_windows(docs: DataFrame, training: str, text_col: str) -> DataFrame:
    """``key`` (a window), ``n``: how often each occurs in training texts; 0 if only in others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in (part for batch in batches for part in slices(batch)):
            window, owner = windows([words(t) for t in utf8(part.column(0))])
            held.append(window << 1 | np.array(part.column(1).to_pylist(), dtype=bool)[owner])
            size += len(window)
            if size > BUFFERED:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)       # the last bit tells training texts
        return pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(times * (found & 1))], names=["key", "n"])

    return docs.select(text_col, training).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def least_held(table: DataFrame, count: str, size: Column, held: int) -> int:
    """The least ``count``, a power of two, such that rows with at least that count have a total ``size`` of at most ``held``."""
    sizes = (table.filter(F.col(count) > 0).groupBy(F.floor(F.log2(F.col(count) + 0.5)).alias("power")).agg(F.sum(size).alias("size")).collect())
    least = total = 0
    for row in sorted(sizes, key=lambda r: -r.power):
        total += row["size"]
        if total > held:
            return 2 ** (row.power + 1)
        least = 2 ** row.power
    return max(least, 1)


def train(counted: DataFrame) -> tuple[Trie, DataFrame]:
    """Count contexts in windows that occur in training texts (``n`` over 0).

    Returns the trie of frequent contexts, and all others as ``context`` and
    ``pairs``, an array of ``pair`` and ``n``.  A context is never split, and
    shorter ones are at least as frequent, so what the trie has is complete.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted((keys, b.column(1).to_numpy()) for b in batches for keys in pair_keys(b.column(0).to_numpy()))

    contexts = stage_table(
        counted.filter("n > 0").mapInArrow(run, "key long, n long").groupBy(F.col("key").alias("pair")).agg(F.sum("n").alias("n"))
        .groupBy(F.shiftright("pair", 8).alias("context"))
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("pair", "n")).alias("pairs")), "contexts")
    frequent = F.col("total") >= least_held(contexts, "total", F.size("pairs"), HELD_PAIRS)
    kept = contexts.filter(frequent).select(F.inline("pairs")).toArrow()
    return (Trie.build(kept.column("pair").to_numpy(), kept.column("n").to_numpy()),
            contexts.filter(~frequent).select("context", "pairs"))


def score_windows(counted: DataFrame) -> DataFrame:
    """``key``, ``n``, ``score``: log10 probability of the last byte of each window after the others."""
    frequent, rare = train(counted)
    trie = counted.sparkSession.sparkContext.broadcast(frequent)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window = batch.column(0).to_numpy()
            logs, complete = trie.value.score(window)
            missing = trie.value.missing(window[~complete]).take(pa.array(np.cumsum(~complete) - 1, mask=complete))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs), missing], names=["key", "n", "score", "missing"])

    def completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window, pairs = batch.column(0).to_numpy(), batch.column(2).flatten()
            full = trie.value.extended(pairs.field("pair").to_numpy(), pairs.field("n").to_numpy(), window)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(full.score(window)[0])], names=["key", "n", "score"])

    first = stage_table(counted.select("key", "n").mapInArrow(scored, "key long, n long, score double, missing array<long>"), "window-scores")
    others = (first.select("key", "n", F.explode("missing").alias("context")).join(rare, "context", "left")
              .groupBy("key", "n").agg(F.flatten(F.collect_list("pairs")).alias("pairs")))
    return first.filter("missing is null").drop("missing").unionByName(
        stage_table(others.mapInArrow(completed, "key long, n long, score double"), "rare-window-scores"))


def score(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows whose ``training`` column is true.

    Returns one row per input row: ``id_col``; ``training``; ``n_tokens``, its
    words and the end token; ``n_known``, those found in training texts;
    ``train_tokens``, all tokens of training texts; ``base_score``, the log10
    probability under smoothed word frequencies; and ``score``, that under
    the PPM model.  Null texts count as empty.  Repeated ids are scored each
    for itself.  Without training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    vocabulary = stage_table(count_words(docs, training, text_col), "word-counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    based = vocabulary.withColumn("base", F.log10((F.col("n") + PRIOR) / F.lit(total + PRIOR * (distinct + 1))))
    known_words = F.col("n") >= least_held(vocabulary, "n", F.lit(1), HELD_WORDS)
    rated = score_windows(stage_table(count_windows(docs, training, text_col), "window-counts"))
    known_windows = F.col("n") >= least_held(rated, "n", F.lit(1), HELD_PAIRS)
    head, top = based.filter(known_words).toArrow(), rated.filter(known_windows).select("key", "score").toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(utf8(head.column("word").combine_chunks()))}, head.column("base").to_numpy(),
        top.column("key").to_numpy(), top.column("score").to_numpy()))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, base, held, logs = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = [words(t) for t in utf8(part.column(3))]
                counts = [Counter([*own, END]) for own in texts]
                places = [np.array([number.get(w, -1) for w in c]) for c in counts]
                times = [np.array(list(c.values())) for c in counts]
                found = [(int(n[p >= 0].sum()), float((n * base[p])[p >= 0].sum()) if len(base) else 0.0) for p, n in zip(places, times)]
                rare = [[(w, n) for (w, n), p in zip(c.items(), at.tolist()) if p < 0] for c, at in zip(counts, places)]

                window, owner = windows(texts)
                each, again = np.unique(window << 8 | owner, return_counts=True)         # a slice has 256 texts at most
                each, owner = each >> 8, each & 0xFF
                place = np.minimum(np.searchsorted(held, each), max(len(held) - 1, 0))
                hit = held[place] == each if len(held) else np.zeros(len(each), dtype=bool)
                value = np.where(hit, logs[place] * again, 0.0) if len(held) else np.zeros(len(each))
                open_ = np.flatnonzero(~hit)
                open_ = open_[np.argsort(owner[open_], kind="stable")]
                sizes = np.bincount(owner[open_], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array([len(t) + 1 for t in texts], pa.int64()),
                     pa.array([k for k, _ in found], pa.int64()), pa.array([b for _, b in found], pa.float64()),
                     pa.array(np.bincount(owner, weights=value, minlength=len(texts))),
                     _lists([len(r) for r in rare], pa.array([w for r in rare for w, _ in r], pa.binary()).cast(pa.string()),
                            pa.array([n for r in rare for _, n in r], pa.int64())),
                     _lists(sizes, pa.array(each[open_]), pa.array(again[open_]))],
                    names=["_row", "_id", "_training", "tokens", "known", "base", "ppm", "words", "windows"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                       F.col(training).alias("_training"), F.col(text_col).alias("_text"))
    parts = stage_table(rows.mapInArrow(
        looked_up, f"_row long, _id {id_type}, _training boolean, tokens long, known long, base double, ppm double, "
                   "words array<struct<key: string, times: long>>, windows array<struct<key: long, times: long>>"), "text-scores")
    more_words = (parts.select("_row", F.inline("words")).join(based.filter(~known_words).withColumnRenamed("word", "key"), "key")
                  .groupBy("_row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                                       F.sum(F.col("times") * F.col("base")).alias("more_base")))
    more_windows = (parts.select("_row", F.inline("windows")).join(rated.filter(~known_windows), "key")
                    .groupBy("_row").agg(F.sum(F.col("times") * F.col("score")).alias("more_ppm")))

    def plus(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0))

    return (parts.drop("words", "windows").join(more_words, "_row", "left").join(more_windows, "_row", "left")
            .select(F.col("_id").alias(id_col), F.col("_training").alias("training"),
                    F.col("tokens").alias("n_tokens"), plus("known").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    plus("base").alias("base_score"), plus("ppm").alias("score")))


def _lists(sizes: list[int] | np.ndarray, keys: pa.Array, times: pa.Array) -> pa.ListArray:
    """Lists of ``key`` and ``times`` with the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.StructArray.from_arrays([keys, times], names=["key", "times"]))
