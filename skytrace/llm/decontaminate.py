"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A test item leaks if a training text holds a copy of it, even an edited one.
The search has two steps:

1. Seeds.  An item's word n-grams that chance would hardly repeat are joined
   to the n-grams of the texts.  How rare an n-gram is follows from how often
   its words occur in the corpus, not from how often the n-gram does, so a
   passage that many texts copy still has seeds.
2. Alignment.  Where a seed matches, item and passage are aligned word by
   word, with gaps and replaced words.  A matching word scores its rarity.
   The item is found if the best alignment has at least ``MIN_SCORE`` of what
   the whole item would score.

An item shorter than a seed is its own seed, but only if it is as rare as
seeds are: the words "in the" are no leak.

A Bloom filter of fixed size keeps n-grams that no item has from being
shuffled; what it lets through by chance the join removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.text import each_utf8, slices, utf8
from skytrace.session import stage_table

SEED_WORDS = 3
MIN_RARITY = 8.0             # a seed is expected at most once in 10^8 words by chance
MIN_SCORE = 0.5
EDIT_COST = 1 / 3            # of a replaced, added or missing word, in average word scores
FILTER_BITS = 24
BLOCK_WORDS = 1 << 16        # words hashed at once
BUFFERED_HASHES = 1 << 20
BASE = 0x9E3779B97F4A7C15    # odd, so that it has an inverse modulo 2^64
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)

# ASCII letters and digits and all bytes of longer characters stay, the rest separates words ...
SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
# ... as do Latin-1 signs, general punctuation, CJK punctuation and full-width signs, here in UTF-8.
MARKS = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80-\xaf][\x80-\xbf]|\xe3\x80[\x80-\xbf]|\xef\xbc[\x80-\x8f]")

# Characters of scripts that put no spaces between words, in UTF-8: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]"
                      rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xf0[\xa0-\xb3][\x80-\xbf]{2}")


def plain(text: bytes | None) -> bytes:
    """Lower-cased words of a text, joined by single spaces; each character of an unspaced script is a word."""
    found = (text or b"").decode().lower().encode().translate(SEPARATED)
    if not found.isascii():
        found = UNSPACED.sub(rb" \g<0> ", MARKS.sub(b" ", found))
    return b" ".join(found.split())


@lru_cache(maxsize=None)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse, modulo 2^64."""
    def of(base: int) -> np.ndarray:
        factors = np.full(count, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return of(BASE), of(pow(BASE, -1, 1 << 64))


def gram_hashes(joined: bytes, size: int) -> np.ndarray:
    """A polynomial hash of each n-gram of ``size`` words in a text of words joined by spaces.

    Sums of the bytes' values times the powers of ``BASE`` give the hash of
    any stretch as a difference, so no n-gram is looked at by itself.
    """
    raw = np.frombuffer(joined, dtype=np.uint8)
    spaces = np.flatnonzero(raw == 0x20)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(raw)]
    count = len(starts) - size + 1 if len(raw) else 0
    found = [np.zeros(0, dtype=np.uint64)]
    for first in range(0, count, BLOCK_WORDS):
        last = min(first + BLOCK_WORDS, count)
        low, high = starts[first], ends[last + size - 2]
        up, down = _powers(1 << int(high - low).bit_length())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[raw[low:high]] * up[:high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first + size - 1:last + size - 1] - low
        found.append((sums[end] - sums[begin]) * down[begin])
    return np.concatenate(found)


def seed_hashes(joined: bytes, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each of the sizes, and the word at which each begins."""
    found = [np.zeros(0, dtype=np.uint64), *(gram_hashes(joined, n) for n in sizes)]
    return np.concatenate(found), np.concatenate([np.arange(len(f)) for f in found])


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return hashes & mask, hashes >> np.uint64(FILTER_BITS) & mask


def bloom_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Bits of a Bloom filter over a column of hashes: 2 MB, whatever the number of rows."""
    mask = (1 << FILTER_BITS) - 1
    both = F.array(F.col(column).bitwiseAND(mask), F.shiftright(column, FILTER_BITS).bitwiseAND(mask))
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    bits[hashes.select(F.explode(both).alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
    return np.packbits(bits, bitorder="little")


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may have been put into a filter."""
    first, second = _slots(hashes)
    return (bits[first >> np.uint64(3)] >> (first & np.uint64(7)).astype(np.uint8)
            & bits[second >> np.uint64(3)] >> (second & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _items(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Items that have a word: their words, and the hashes of these and of their n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = [plain(t) for t in utf8(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([j.decode().split() for j in joined], pa.list_(pa.string())),
                 *(pa.array([gram_hashes(j, min(n, j.count(b" ") + 1)).view(np.int64) for j in joined], pa.list_(pa.int64()))
                   for n in (1, SEED_WORDS))],
                names=["item", "item_id", "words", "hashes", "grams"])

    id_type = benchmark.schema[item_col].dataType.simpleString()
    rows = benchmark.select(F.monotonically_increasing_id(), item_col, text_col)
    return stage_table(rows.mapInArrow(run, f"item long, item_id {id_type}, words array<string>, hashes array<long>, grams array<long>")
                       .filter(F.size("words") > 0), "test-items")


def _rarity(docs: DataFrame, text_col: str, vocabulary: DataFrame) -> DataFrame:
    """``hash``, ``rarity``: minus log10 of the share that each vocabulary word has in all words of the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(bloom_filter(vocabulary, "hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = 0, [], 0
        for batch in batches:
            for text in each_utf8(batch.column(0)):
                hashes = gram_hashes(plain(text), 1)
                total += len(hashes)
                waiting.append(hashes[may_contain(shared.value, hashes)])
                size += len(waiting[-1])
                if size > BUFFERED_HASHES:
                    yield counted(waiting)
                    waiting, size = [], 0
        yield counted([*waiting, np.zeros(0, dtype=np.uint64)])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total])], names=["hash", "n"])

    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["hash", "n"])

    counts = stage_table(docs.select(text_col).mapInArrow(run, "hash long, n long")
                         .groupBy("hash").agg(F.sum("n").alias("n")), "item-words")
    total = counts.filter("hash is null").agg(F.max("n")).first()[0] or 0
    share = (F.coalesce("n", F.lit(0)) + 0.5) / (total + 1)
    return vocabulary.join(counts, "hash", "left").select("hash", (-F.log10(share)).alias("rarity"))


def _seeds(items: DataFrame) -> DataFrame:
    """``gram``, ``item``, ``at``: the rare n-grams of each item, and in any case its rarest if it has a whole seed."""
    def rarity(at: Column) -> Column:
        return F.aggregate(F.slice("weights", at + 1, SEED_WORDS), F.lit(0.0), lambda a, b: a + b)

    grams = (items.select("item", "weights", F.posexplode("grams").alias("at", "gram"))
             .select("item", "at", "gram", (F.size("weights") >= SEED_WORDS).alias("whole"), rarity(F.col("at")).alias("rarity")))
    rarest = grams.groupBy("item").agg(F.max("rarity").alias("most"))
    return (grams.join(rarest, "item").filter((F.col("rarity") >= MIN_RARITY) | (F.col("whole") & (F.col("rarity") == F.col("most"))))
            .select("gram", "item", "at"))


def align(item: np.ndarray, weights: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of an item with a passage, both given as word numbers.

    Returns its share of the item's own score, and the first and last word of
    the passage that it covers.
    """
    cost = float(weights.mean()) * EDIT_COST
    place = np.arange(len(passage))
    score, start = np.zeros(len(passage) + 1), np.arange(len(passage) + 1)
    best, first, last = 0.0, 0, -1
    for word, weight in zip(item, weights):
        paired = score[:-1] + np.where(passage == word, weight, -cost)
        missing = score[1:] - cost
        value = np.maximum(paired, missing)
        begin = np.where(paired >= missing, start[:-1], start[1:])
        begin = np.where(value > 0, begin, place + 1)
        value = np.maximum(value, 0)
        # words added to the passage: carry the best value to the right at a cost for each
        slope = value + cost * place
        source = np.maximum.accumulate(np.where(slope >= np.maximum.accumulate(slope), place, 0))
        score = np.r_[0.0, slope[source] - cost * place]
        start = np.r_[0, begin[source]]
        end = int(score.argmax())
        if score[end] > best:
            best, first, last = float(score[end]), int(start[end]), end - 1
    return best / float(weights.sum()), first, last


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch)):
        rows = []
        for r in part.to_pylist():
            text = plain(r["text"].encode()).decode().split()
            low = max(0, r["low"])
            number = {w: i for i, w in enumerate(dict.fromkeys(r["words"]))}
            passage = np.array([number.get(w, -1) for w in text[low:r["high"]]], dtype=np.int64)
            score, first, last = align(np.array([number[w] for w in r["words"]]), np.array(r["weights"]), passage)
            if score >= MIN_SCORE:
                rows.append({"id": r["id"], "text_hash": r["text_hash"], "item_id": r["item_id"],
                             "score": score, "first_word": low + first, "last_word": low + last})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _leaks(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str,
           item_text_col: str) -> DataFrame:
    items = _items(benchmark, item_col, item_text_col)
    places = items.select("item", F.posexplode("hashes").alias("at", "hash"))
    weighted = (places.join(_rarity(docs, text_col, places.select("hash").distinct()), "hash").groupBy("item")
                .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "rarity"))), lambda x: x.rarity).alias("weights")))
    items = stage_table(items.join(weighted, "item"), "weighted-items")
    seeds = stage_table(_seeds(items), "seeds")
    shared = docs.sparkSession.sparkContext.broadcast(bloom_filter(seeds, "gram"))
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SEED_WORDS))).distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keep, hits = [], []
                for i, text in enumerate(utf8(part.column(2))):
                    grams, places = seed_hashes(plain(text), sizes)
                    at = np.flatnonzero(may_contain(shared.value, grams))
                    if len(at):
                        keep.append(i)
                        hits.append([{"gram": g, "place": p} for g, p in zip(grams[at].view(np.int64).tolist(), places[at].tolist())])
                if keep:
                    rows = pa.array(keep)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(rows) for c in part.columns),
                         pa.array(hits, pa.list_(pa.struct([("gram", pa.int64()), ("place", pa.int64())])))],
                        names=["row", "id", "text", "hits"])

    id_type = docs.schema[id_col].dataType.simpleString()
    suspects = stage_table(
        docs.select(F.monotonically_increasing_id(), id_col, text_col).mapInArrow(
            run, f"row long, id {id_type}, text string, hits array<struct<gram: long, place: long>>"), "suspects")
    # the passage may be longer or shorter than the item by half
    start = F.col("place") - F.col("at")
    pairs = (suspects.select("row", F.inline("hits")).join(seeds, "gram").groupBy("row", "item")
             .agg(F.min(start).alias("start"), F.max(start).alias("stop")))
    found = (pairs.join(items.drop("hashes", "grams"), "item").join(suspects.select("row", "id", "text"), "row")
             .select("id", F.xxhash64("text").alias("text_hash"), "text", "item_id", "words", "weights",
                     (F.col("start") - F.size("words") / 2).cast("long").alias("low"),
                     (F.col("stop") + F.size("words") * 1.5).cast("long").alias("high")))
    item_type = benchmark.schema[item_col].dataType.simpleString()
    return found.mapInArrow(_aligned, f"id {id_type}, text_hash long, item_id {item_type}, score double, "
                                      "first_word long, last_word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Test items that training texts contain, one row for each text and item.

    Returns ``id_col``, ``item_col``, ``score`` (1 for a verbatim copy), and
    ``first_word`` and ``last_word``, the place of the passage counted in
    words from 0.  Null texts contain nothing; items of fewer than
    ``SEED_WORDS`` words are searched for if chance would hardly repeat them.  Repeated rows are reported
    each for itself.  Other columns are ignored, whatever their names.
    """
    return _leaks(docs, benchmark, id_col, text_col, item_col, item_text_col).select(
        F.col("id").alias(id_col), F.col("item_id").alias(item_col), "score", "first_word", "last_word")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    found = stage_table(_leaks(docs, benchmark, id_col, text_col, item_col, item_text_col)
                        .select(F.col("id").alias("_id"), "text_hash").distinct(), "leaking-texts")
    same: Column = docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
