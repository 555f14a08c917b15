"""Language identification with bit-sliced Bloom filters.

One table of bit masks holds a Bloom filter for every language side by side:
bit L of a slot belongs to language L.  Looking up a 4-byte n-gram reads a
few slots and ands them, which returns all languages that contain the n-gram
at once.  A text's hits are counted per language, reduced by the hits that a
filter as full as the language's gives by chance, and the largest share wins.

A language's filter holds the n-grams that make up at least ``MIN_SHARE`` of
its text.  There are at most 1 / MIN_SHARE of them whatever the size of the
corpus, and stray foreign words stay below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skytrace.llm.text import each_utf8
from skytrace.session import stage_table

MIN_SHARE = 2e-5
SLOT_BITS = 20
HASH_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)   # odd 64-bit multipliers
MASK_BITS = 64
UNKNOWN = "und"
BUFFERED_GRAMS = 1 << 20


def letters(text_col: str | Column) -> Column:
    """Lower-cased text with everything but letters and marks as single spaces; null if it has no letter."""
    text = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.when(text.rlike(r"\p{L}"), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def grams(text: bytes) -> np.ndarray:
    """The 4-byte n-grams of a normalised text padded with two spaces on each side."""
    raw = np.frombuffer(b"  " + text + b"  ", dtype=np.uint8).astype(np.uint32)
    return raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]


def slots(found: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of each n-gram, one array for each hash function."""
    for factor in HASH_FACTORS:
        yield found.astype(np.uint64) * np.uint64(factor) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageModel:
    """``languages`` by bit number, most text first; ``masks``: slots x words of 64 bits; ``chance``: false-positive rates."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def shares(self, text: bytes) -> np.ndarray:
        """For each language, the corrected share of the text's n-grams that it contains."""
        hits = np.bitwise_and.reduce([self.masks[s] for s in slots(grams(text))])
        counted = np.array([np.count_nonzero(hits[:, i // MASK_BITS] & np.uint64(1 << i % MASK_BITS))
                            for i in range(len(self.languages))])
        return np.clip((counted / len(hits) - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and its share.  Ties go to the language with more training text."""
        if text is None or not self.languages:
            return UNKNOWN, 0.0
        found = self.shares(text)
        best = int(found.argmax())
        return self.languages[best], float(found[best])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language for one task's texts."""
    waiting: dict[str, list[np.ndarray]] = {}
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def merge(lang: str) -> None:
        keys, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        if lang in totals:
            both = np.concatenate([totals[lang][0], keys])
            counts = np.concatenate([totals[lang][1], counts])
            keys, where = np.unique(both, return_inverse=True)
            counts = np.bincount(where, weights=counts).astype(np.int64)
        totals[lang] = keys, counts

    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), each_utf8(batch.column(1))):
            waiting.setdefault(lang, []).append(grams(text))
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] > BUFFERED_GRAMS:
                merge(lang)
                size[lang] = 0
    for lang in list(waiting):
        merge(lang)
    for lang, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts)],
            names=["lang", "gram", "n"])


def build(frequent: list[tuple[str, int]], languages: list[str]) -> LanguageModel:
    """Fill the filters with (language, n-gram) pairs."""
    words = max(1, -(-len(languages) // MASK_BITS))
    masks = np.zeros((1 << SLOT_BITS, words), dtype=np.uint64)
    number = {lang: i for i, lang in enumerate(languages)}
    keys = np.array([g for _, g in frequent], dtype=np.uint32)
    owner = np.array([number[lang] for lang, _ in frequent], dtype=np.int64)
    fill = np.zeros(len(languages))
    for i in range(len(languages)):
        for found in slots(keys[owner == i]):
            masks[found, i // MASK_BITS] |= np.uint64(1 << i % MASK_BITS)
        fill[i] = np.count_nonzero(masks[:, i // MASK_BITS] & np.uint64(1 << i % MASK_BITS)) / len(masks)
    return LanguageModel(languages, masks, fill ** len(HASH_FACTORS))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          min_share: float = MIN_SHARE) -> LanguageModel:
    """Count n-grams over all rows that have a language and a letter, and build the filters.

    What reaches the driver is bounded: at most ``1 / min_share`` n-grams for
    each language.  Without such rows the model knows no language.
    """
    rows = (docs.select(F.col(lang_col).alias("lang"), letters(docs[text_col]).alias("text"))
            .filter("lang is not null and text is not null"))
    counts = stage_table(rows.mapInArrow(_counted, "lang string, gram long, n long")
                         .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "lang").filter(F.col("n") >= F.col("total") * min_share)
    languages = sorted(totals.collect(), key=lambda r: (-r.total, r.lang))
    return build([(r.lang, r.gram) for r in kept.select("lang", "gram").collect()],
                 [r.lang for r in languages])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Struct of ``lang``, the predicted language, and ``score``, 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def run(column: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in each_utf8(column)]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang", "score"])

    return run(letters(docs[text_col]))
