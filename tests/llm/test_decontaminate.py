"""Leaks of test items: alignment against the textbook recurrence, planted copies, clean texts."""

import random

import numpy as np
import pytest

from skytrace.llm import decontaminate as dc


def brute_align(item, weights, passage):
    cost = sum(weights) / len(weights) * dc.EDIT_COST
    table = [[0.0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i in range(1, len(item) + 1):
        for j in range(1, len(passage) + 1):
            same = weights[i - 1] if item[i - 1] == passage[j - 1] else -cost
            table[i][j] = max(0, table[i - 1][j - 1] + same, table[i - 1][j] - cost, table[i][j - 1] - cost)
    return max(map(max, table)) / sum(weights)


def test_alignment_equals_the_recurrence():
    rng = random.Random(2)
    for _ in range(200):
        item = [rng.randrange(6) for _ in range(rng.randrange(1, 12))]
        weights = [rng.choice([1.0, 2.5, 6.0]) for _ in item]
        passage = [rng.randrange(-1, 6) for _ in range(rng.randrange(1, 25))]
        score, first, last = dc.align(np.array(item), np.array(weights), np.array(passage))
        assert score == pytest.approx(brute_align(item, weights, passage))
        if score:
            again = dc.align(np.array(item), np.array(weights), np.array(passage[first:last + 1]))
            assert again[0] == pytest.approx(score)


def made_up(rng, n):
    """Made-up prose: a few frequent words and many rare ones."""
    return [rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.5 else f"w{rng.randrange(4000)}"
            for _ in range(n)]


def test_planted_copies_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(7)
    items = {i: made_up(rng, rng.randrange(15, 60)) for i in range(30)}
    docs, leaks = [], set()
    for d in range(400):
        text = made_up(rng, rng.randrange(50, 600))
        if d % 4 == 0:
            i = rng.randrange(30)
            copy = list(items[i])
            for _ in range((d // 4) % 4 * len(copy) // 20):            # up to 15 % of the words edited
                k = rng.randrange(len(copy))
                copy[k:k + 1] = rng.choice([[], ["new"], [copy[k], "more"]])
            at = rng.randrange(len(text))
            text[at:at] = copy
            leaks.add((d, i))
        docs.append((d, " ".join(text).capitalize() + ".", "x"))
    benchmark = spark.createDataFrame([(i, ", ".join(t)) for i, t in items.items()], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    got = dc.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == leaks
    assert {round(r.score, 6) for r in got if r.doc_id % 16 == 0} == {1.0}
    kept = dc.drop_leaks(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, *_ in docs} - {d for d, _ in leaks}


def test_odd_rows(spark):
    item = "one rare item that nobody else would ever write down"
    docs = spark.createDataFrame([(1, None), (None, f"x {item} y"), (None, "clean"), (2, item), (2, item), (3, "")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item), (5, None), (6, "two words"), (7, item)], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id or 0) for r in dc.find_leaks(docs, benchmark).collect())
    assert got == [(0, 0), (0, 7), (2, 0), (2, 0), (2, 7), (2, 7)]
    assert sorted((r.doc_id or 0, r.text or "") for r in dc.drop_leaks(docs, benchmark).collect()) == [(0, "clean"), (1, ""), (3, "")]
    assert dc.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert dc.find_leaks(docs.limit(0), benchmark).count() == 0


def test_hashes_depend_on_the_words_alone(monkeypatch):
    texts = ["One, two\tTHREE! four", "zero one two — three «four» five", "Ünder über", "", "!?", "one"]
    joined = [dc.plain(t.encode()) for t in texts]
    assert joined == [b"one two three four", b"zero one two three four five", "ünder über".encode(), b"", b"", b"one"]
    for block in (1 << 16, 2):
        monkeypatch.setattr(dc, "BLOCK_WORDS", block)
        grams = [dc.gram_hashes(j, 3).tolist() for j in joined]
        assert [len(g) for g in grams] == [2, 4, 0, 0, 0, 0] and grams[0] == grams[1][1:3]
        assert len(set(grams[1])) == 4 and dc.gram_hashes(b"one", 1)[0] == dc.gram_hashes(joined[1], 1)[1]


def test_copies_in_scripts_without_spaces(spark):
    """Sentences made up for the test; the second text holds the item between other clauses."""
    item = "水は百度で沸騰し、零度で凍ります。"
    texts = ["今日は天気がいいので散歩に行きました。", f"先生は言った、{item}それから帰った。", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dc.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [1]


def test_items_shorter_than_a_seed(spark):
    """Rare short items are found; frequent ones, which any text may hold, are not."""
    rng = random.Random(4)
    texts = [" ".join(made_up(rng, 300)) for _ in range(100)]
    texts += [f"{texts[0]} Zanzibar, photosynthesis! {texts[1]}", "photosynthesis only", "zanzibar and photosynthesis"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Zanzibar photosynthesis"), (2, "in the"), (3, "the"), (4, "!")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in dc.find_leaks(docs, items).collect()] == [(100, 1)]
