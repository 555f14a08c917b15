"""Text quality by naive Bayes support vectors.

A text is the set of n-grams it contains: byte trigrams, and how often a word
bigram is one word twice.  Each is scaled by the logarithm of how much more
often it occurs in good than in bad texts, and a linear model with hinge loss is fitted on the scaled indicators by dual
coordinate descent.  A sigmoid, fitted on rows that the support vectors have
not seen, turns the margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skytrace.llm.text import each_utf8, slices, utf8

TRIGRAM_BITS = 16
REPEAT_LEVELS = 16       # indicators of a share of repeated words of 1/16, 2/16 and so on
FEATURES = (1 << TRIGRAM_BITS) + REPEAT_LEVELS
FIT_ROWS = 20_000        # labelled texts a model is fitted on at most
CALIBRATION_SHARE = 5    # every fifth of them sets the sigmoid
SMOOTHING = 1.0
PENALTY = 1.0
TOLERANCE = 0.1          # largest projected gradient at which the model counts as fitted


def ngrams(text: bytes | None) -> np.ndarray:
    """Numbers of the n-grams that a text contains, in order.

    Trigrams, with a space added at both ends of the text, are hashed.  The
    last numbers stand for the share of words that equal the word before.
    """
    raw = np.frombuffer(b" " + (text or b"") + b"  ", dtype=np.uint8).astype(np.uint32)
    packed = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    seen = np.zeros(FEATURES, dtype=bool)
    seen[packed * np.uint32(2654435761) >> np.uint32(32 - TRIGRAM_BITS)] = True
    words = (text or b"").split()
    repeats = sum(map(eq, words, words[1:]))
    seen[1 << TRIGRAM_BITS:][:REPEAT_LEVELS * repeats // max(1, len(words) - 1)] = True
    return np.flatnonzero(seen).astype(np.uint32)


@dataclass
class QualityModel:
    """``ratio``: log-count ratios; ``weights`` and ``bias``: the linear model; ``slope``, ``shift``: the sigmoid."""

    ratio: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        scaled = self.ratio[features]
        length = np.sqrt(np.dot(scaled, scaled)) or 1.0
        return float(np.dot(self.weights[features], scaled) / length + self.bias)

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram, log of its smoothed share among good texts over that among bad ones."""
    shares = []
    for wanted in (True, False):
        counts = np.full(FEATURES, SMOOTHING)
        for text, label in zip(texts, good):
            if label == wanted:
                counts[text] += 1
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(texts: list[np.ndarray], good: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the hinge loss, by coordinate descent on its dual.

    The two classes weigh the same in total, so the rarer one is not ignored.
    Passes over the texts go on until one finds no projected gradient above
    ``TOLERANCE``.
    """
    share = np.clip(good.mean(), 1e-9, 1 - 1e-9)
    limit = np.where(good, 0.5 / share, 0.5 / (1 - share)) * PENALTY
    sign = np.where(good, 1.0, -1.0)
    lengths = [np.sqrt((ratio[t] ** 2).sum()) or 1.0 for t in texts]
    dual, weights, bias = np.zeros(len(texts)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(0)
    furthest = np.inf
    while furthest > TOLERANCE:
        furthest = 0.0
        for i in order.permutation(len(texts)):
            scaled = ratio[texts[i]] / lengths[i]                         # not held for all texts, to save memory
            gradient = sign[i] * (np.dot(weights[texts[i]], scaled) + bias) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), limit[i])     # texts have length 1, the bias 1
            if step := (new - dual[i]) * sign[i]:
                furthest = max(furthest, 2 * abs(step))
                dual[i] = new
                weights[texts[i]] += step * scaled
                bias += step
    return weights, bias


def fit_sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the sigmoid that best explains ``good``, by Newton's method."""
    x = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * found)
        found -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


def fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on hashed texts and their labels.  Without both classes every score is the (smoothed) share of good texts."""
    zero = np.zeros(FEATURES)
    held = np.arange(len(texts)) % CALIBRATION_SHARE == 0
    if min((good & ~held).sum(), (~good & ~held).sum()) == 0:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(zero, zero, 0.0, 0.0, float(np.log(share / (1 - share))))
    seen = [t for t, h in zip(texts, held) if not h]
    ratio = log_count_ratios(seen, good[~held])
    model = QualityModel(ratio, *fit_hinge(seen, good[~held], ratio), 1.0, 0.0)
    margins = np.array([model.margin(t) for t, h in zip(texts, held) if h])
    model.slope, model.shift = fit_sigmoid(margins, good[held])
    return model


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit a model on the labelled documents: at most ``fit_rows`` of them, chosen by a hash of their ids.

    Labels without a value or document are ignored; of several labels for one
    id the greatest counts.  The chosen ids are few enough to broadcast, and
    the model is fitted in one task that holds ``fit_rows`` sets of n-grams.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg((F.max(label_col) > 0).alias("_good"))
              .orderBy(F.xxhash64("_id"), "_id").limit(fit_rows))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_id", "_text", "_good"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([ngrams(t).tobytes() for t in utf8(part.column(1))],
                                              pa.binary()), part.column(2)],
                    names=["_id", "features", "good"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, good = [], []
        for batch in batches:
            texts += [np.frombuffer(x, dtype=np.uint32) for x in batch.column(1).to_pylist()]
            good += batch.column(2).to_pylist()
        m = fit(texts, np.array(good, dtype=bool))
        yield pa.RecordBatch.from_pylist([{
            "ratio": m.ratio.tobytes(), "weights": m.weights.tobytes(),
            "bias": m.bias, "slope": m.slope, "shift": m.shift}])

    id_type = docs.schema[id_col].dataType.simpleString()
    row = (rows.mapInArrow(hashed, f"_id {id_type}, features binary, good boolean")
           .repartition(1).sortWithinPartitions(F.xxhash64("_id"), "features")
           .mapInArrow(fitted, "ratio binary, weights binary, bias double, slope double, shift double")
           .first())
    if row is None:
        return fit([], np.zeros(0, dtype=bool))
    return QualityModel(np.frombuffer(row.ratio), np.frombuffer(row.weights),
                        row.bias, row.slope, row.shift)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Probability, 0 to 1, that each text is good.  Null and empty texts score as blank ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(ngrams(t)) for t in each_utf8(column)], pa.float64())

    return run(docs[text_col])
