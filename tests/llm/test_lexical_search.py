"""Ranked documents against scores computed for every pair."""

import gc
import math
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest

from skytrace.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(items, docs, k=20):
    held = [(i, Counter(split(text))) for i, text in docs]
    n = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, counts in held:
            m = 75 + 25 * sum(counts.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in split(text) if counts[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def made_texts(n, seed):
    """Texts made up for the test, in two vocabularies with frequent and rare words."""
    rng = random.Random(seed)
    words = [[f"{a}{i}" for i in range(300)] for a in ("été", "Wort")]
    return [" ".join(rng.choices(words[i % 2], [1 / (j + 1) for j in range(300)], k=rng.randint(1, 60))) for i in range(n)]


@pytest.mark.parametrize("item_bytes", [lexical_search.ITEM_BYTES, 2_000])        # all items together, and in blocks
def test_ranks_equal_brute_force(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "SAMPLED", 0.2)
    docs = [(i, t) for i, t in enumerate(made_texts(700, 1))]
    docs += [(700 + i, docs[3][1]) for i in range(40)]                             # ties
    docs += [(800, None), (801, ""), (802, " -- \t"), (None, docs[5][1]), (803, "été1 " * 20_000), (804, "wort1-WORT2_wort1\x7fé\x80")]
    items = [(i, t) for i, t in enumerate(made_texts(50, 2))] + [(60, None), (61, "?!"), (62, "unseen"), (63, docs[3][1]), (64, "Wort1 wort1 É é")]
    made = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item long, score string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    got = lexical_search.rank_documents(asked, made)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute(items, docs)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a")], "item_id long, text string")
    got = [tuple(r) for r in lexical_search.rank_documents(items, docs).collect()]
    assert sorted(r[:3] for r in got) == [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]
    assert lexical_search.rank_documents(items.limit(0), docs).count() == 0
    assert lexical_search.rank_documents(items, docs.limit(0)).count() == 0


def test_values_of_a_searched_group_are_freed_at_once():
    """Tasks search group after group; without this, memory grows with the documents of a task."""
    texts = [t.encode() for t in made_texts(30, 3)]
    number = {t: i for i, t in enumerate(sorted({t for text in texts for t in lexical_search.terms(text)}))}
    tree = lexical_search.ItemTree.build(texts, number, np.ones(len(number), dtype=np.int64))
    values = np.random.default_rng(4).integers(0, 9, (100, len(number))).astype(float)
    held, best = weakref.ref(values), lexical_search.Best(np.zeros(len(texts), dtype=np.int64), 5)
    gc.disable()
    try:
        lexical_search.search_group(tree, values, np.arange(100), best)
        del values
        assert held() is None
    finally:
        gc.enable()
    assert all(len(ids) == 5 for ids in best.ids)
