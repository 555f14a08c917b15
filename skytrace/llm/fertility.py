"""Quality rules: repetition and symbols, then tokeniser fertility in bands per language.

A subword vocabulary made for natural text splits junk into more pieces than
prose.  Three figures show it: characters per token, the share of tokens that
are single bytes because no piece fits, and the entropy of the tokens.  What is
normal differs by language, so each language has its own band around its
median, as wide as the middle half of its texts suggests.  A text outside a
band is rejected.  The fewer texts a language has, the more its band leans on
that of the whole corpus, which texts of no language are held against.  Long texts repeat more tokens than short ones, so entropy is compared
after the corpus's trend over length is taken out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.text import slices, utf8
from skytrace.session import stage_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50    # of a text's words that lie in repeated three-word windows
PRIOR_TEXTS = 20             # the whole corpus's band counts as much as this many texts of a language
BROADCAST_GROUPS = 10_000    # bands of more languages than this are joined by a shuffle
BAND_SIGMAS = 4
# per figure: whether low or high values are rejected, and the least width of the band on
# either side, about that of natural prose in one language, so that very uniform groups are not held to less
FIGURES = {"chars_per_token": (True, True, 0.15), "byte_share": (False, True, 0.05), "token_entropy": (True, False, 0.04)}
REMEMBERED = 400_000         # words whose pieces a task keeps


def base_counts(raw: bytes) -> tuple[list[bytes], tuple[int, int, int, int, int]]:
    """Words of a text, and their number, code points, symbols, repeated lines and repeated words.

    Words are runs without ASCII white space.  A line counts as repeated if it
    has a word and equals an earlier line; a word, if it lies in a three-word
    window that the text has at least twice.
    """
    words = raw.split()
    white = len(raw) - sum(map(len, words))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.split()]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated, covered = 0, 0                     # words before ``covered`` are counted already
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return words, (len(words), len(raw.decode()) - white, symbols, len(lines) - len(set(lines)), repeated)


class Pieces(dict):
    """Piece ids, as bytes of unsigned 16-bit numbers, of the words met so far."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.processor.vocab_size())])

    def learn(self, words: set[bytes]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in words if w not in self]
        for word, ids in zip(new, self.processor.encode([w.decode() for w in new], num_threads=1)):
            self[word] = np.array(ids, dtype=np.uint16).tobytes()

    def figures(self, words: list[bytes], chars: int) -> tuple[float | None, float | None, float | None]:
        """Characters per token, share of byte tokens, and token entropy as a share of its maximum."""
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=np.uint16)
        if len(ids) < 2:
            return None, None, None
        times = np.bincount(ids)
        times = times[times > 0]
        entropy = 1 - (times * np.log(times)).sum() / len(ids) / np.log(len(ids))
        return chars / len(ids), float(self.is_byte[ids].mean()), float(entropy)


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One set of pieces for all tasks that a Python worker runs in turn."""
    return Pieces(model)


def measure(docs: DataFrame, model: bytes, id_col: str, text_col: str, group_col: str) -> DataFrame:
    """Base counts and fertility figures of every text, with its group."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            for part in slices(batch):
                found = [base_counts(t or b"") for t in utf8(part.column(2))]
                pieces.learn({w for words, _ in found for w in words})
                figures = [pieces.figures(words, n[1]) for words, n in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     *(pa.array([n[i] for _, n in found], pa.int64()) for i in range(len(counts))),
                     *(pa.array([f[i] for f in figures], pa.float64()) for i in range(len(FIGURES)))],
                    names=["_id", "_group", *counts, *FIGURES])
        pieces.clear()                           # the worker may serve other steps next

    id_type = docs.schema[id_col].dataType.simpleString()
    fields = [f"_id {id_type}", "_group string", *(f"{c} long" for c in counts), *(f"{f} double" for f in FIGURES)]
    return docs.select(id_col, F.col(group_col).cast("string"), text_col).mapInArrow(run, ", ".join(fields))


def _bands(rows: DataFrame) -> list[Column]:
    """Lower and upper limit of each figure, from its quartiles over the rows of a group."""
    found = []
    for name, (low, high, least) in FIGURES.items():
        quartiles = F.percentile_approx(f"_{name}", [0.25, 0.5, 0.75], 1000)
        sigma = (quartiles[2] - quartiles[0]) / 1.349
        width = F.greatest(BAND_SIGMAS * sigma, F.lit(least))
        found.append(F.struct((quartiles[1] - width if low else F.lit(float("-inf"))).alias("low"),
                              (quartiles[1] + width if high else F.lit(float("inf"))).alias("high")).alias(f"{name}_band"))
    return found


def apply_rules(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                group_col: str = "lang") -> DataFrame:
    """Judge every text by the base rules and by its language's fertility bands.

    ``model`` is the content of a SentencePiece file.  Returns one row per
    input row: ``id_col``, the base counts, ``base_failed``, ``kept`` and the
    fertility figures (null for texts of fewer than two tokens).  Null texts
    count as empty and fail.  The bands come from all texts that pass the base
    rules.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = stage_table(measure(docs, model, id_col, text_col, group_col).withColumn("base_failed", failed), "fertility")
    length = F.log(F.col("word_chars") / F.col("chars_per_token"))           # of the number of tokens
    trend = rows.filter("not base_failed").agg(F.regr_slope("token_entropy", length)).first()[0] or 0.0
    rows = rows.withColumns({f"_{name}": F.col(name) for name in FIGURES}
                            | {"_token_entropy": F.col("token_entropy") - trend * length})
    passed = rows.filter("not base_failed")
    own = stage_table(passed.filter("_group is not null").groupBy("_group")
                      .agg((F.count(F.lit(1)) / (F.count(F.lit(1)) + PRIOR_TEXTS)).alias("_weight"), *_bands(passed)), "bands")
    if own.count() <= BROADCAST_GROUPS:
        own = F.broadcast(own)
    whole = passed.agg(*_bands(passed)).first()
    inside = F.lit(True)
    for name in FIGURES:
        band = F.col(f"{name}_band")
        low, high = (F.coalesce(band[side] * F.col("_weight") + F.lit(whole[f"{name}_band"][side]) * (1 - F.col("_weight")),
                                F.lit(whole[f"{name}_band"][side]), F.lit(limit))
                     for side, limit in (("low", float("-inf")), ("high", float("inf"))))
        inside &= F.coalesce(F.col(f"_{name}").between(low, high), F.lit(True))
    return (rows.join(own, "_group", "left").withColumn("kept", ~F.col("base_failed") & inside)
            .select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", *FIGURES))
