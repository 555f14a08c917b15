"""Quality and language models: held-out accuracy on made-up texts, exact parts by direct computation, odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.llm import language, quality

SYLLABLES = {"aa": ["ka", "lo", "mi", "ra", "tu"], "bb": ["sch", "ung", "eit", "der", "ka"], "cc": ["ción", "que", "los", "mi", "ñe"]}


def prose(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, lang := rng.choice(list(SYLLABLES))), lang, 0.5) for i in range(400)]
    odd = [(900, None, None, 0.5), (901, "123 !?", "aa", 0.5), (902, "", "bb", 0.5), (None, rows[0][1], None, 0.5)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = language.train(docs.filter("doc_id % 5 != 0"))
    found = docs.select("doc_id", "lang", language.identify(docs, model).alias("f")).select("doc_id", "lang", "f.lang", "f.score").collect()
    assert len(found) == len(rows) + len(odd)
    held = [(r[1], r[2]) for r in found if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 0]
    assert np.mean([a == b for a, b in held]) == 1
    assert {r[0]: (r[2], r[3]) for r in found if (r[0] or 0) >= 900} == {i: ("und", 0.0) for i in (900, 901, 902)}
    assert all(0 <= r[3] <= 1 for r in found)
    nothing = language.train(docs.limit(0))
    assert {r[0] for r in docs.select(language.identify(docs, nothing)["lang"]).collect()} == {"und"}


def test_filters_return_every_language_of_an_ngram():
    pairs = [(lang, int(g)) for k, lang in enumerate(f"l{i:02}" for i in range(70)) for g in range(k, k + 50)]
    model = language.build(pairs, sorted({lang for lang, _ in pairs}))
    assert model.masks.shape[1] == 2
    for lang, gram in pairs:
        i = model.languages.index(lang)
        hits = np.bitwise_and.reduce([model.masks[s] for s in language.slots(np.array([gram], dtype=np.uint32))])
        assert hits[0, i // 64] >> np.uint64(i % 64) & np.uint64(1)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, "aa") if i % 4 else " | ".join(f"{w}$$" for w in prose(rng, "aa").split()), "x") for i in range(400)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "a", "x"), (None, rows[1][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, 1), (5, None), (None, 0), (7777, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels.filter("doc_id % 5 != 0"), fit_rows=200)
    found = {r[0]: r[1] for r in docs.select("doc_id", quality.score(docs, model).alias("s")).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] > 0.5) == (i % 4 > 0) for i in range(0, 400, 5))
    one_class = quality.train(docs, labels.filter("quality = 1"))
    assert docs.filter(quality.score(docs, one_class) < 0.5).count() == 0
    none = quality.train(docs, labels.limit(0))
    assert docs.select(F.max(quality.score(docs, none))).first()[0] == pytest.approx(0.5)


def test_dual_descent_reaches_the_optimum(monkeypatch):
    """The loss of the fitted model equals the greatest value of the dual problem, found by plain gradient ascent."""
    monkeypatch.setattr(quality, "TOLERANCE", 1e-6)
    rng = np.random.default_rng(0)
    texts = [np.unique(rng.integers(0, 40, 12)).astype(np.uint32) for _ in range(60)]
    good = np.array([3 in t or 5 in t for t in texts]) ^ (rng.random(60) < 0.1)
    ratio = quality.log_count_ratios(texts, good)
    weights, bias = quality.fit_hinge(texts, good, ratio)
    rows = np.zeros((60, 41))
    for row, t in zip(rows, texts):
        row[t] = ratio[t] / np.sqrt((ratio[t] ** 2).sum())
    rows[:, 40] = 1                                                      # the bias
    sign, limit = np.where(good, 1, -1), np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * quality.PENALTY
    signed = rows * sign[:, None]
    dual = np.zeros(60)
    for _ in range(100_000):
        dual = np.clip(dual + (1 - signed @ (dual @ signed)) / 130, 0, limit)
    greatest = dual.sum() - ((dual @ signed) ** 2).sum() / 2
    found = np.r_[weights[:40], bias]
    loss = (found ** 2).sum() / 2 + (limit * np.maximum(0, 1 - signed @ found)).sum()
    assert loss == pytest.approx(greatest, rel=1e-4)
