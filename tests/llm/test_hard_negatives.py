"""Mined negatives against a direct search over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, block int"


def brute(rows, anchors_every):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in rows:
        if a % anchors_every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows)
        for p, positive, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            near = [(n, i) for n, i, label in scored if label != la and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, positive, r, i, -p, -n) for r, (n, i) in enumerate(near, 1)]
    return sorted(out)


def made_rows(n, width=6, seed=5):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(4, width))
    vectors = (middle[rng.integers(0, 4, n)] + 0.7 * rng.normal(size=(n, width))).astype(np.float32)
    vectors[n // 2:n // 2 + n // 6] = vectors[0]                              # a large group of equal rows
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "x", 1) for i, v in enumerate(vectors)]
    odd = [(n, None, 1, "x", 1), (n + 1, [1.0] * width, None, None, None), (n + 2, [math.nan] * width, 1, "x", 1),
           (n + 3, [None] * width, 1, "x", 1), (n + 4, [math.inf] * width, 1, "x", 1), (None, [1.0] * width, 1, "x", 1),
           (n + 5, [0.0] * width, 2, "x", 1), (n + 6, [], 2, "x", 1), (n + 7, [3.0], 0, "x", 1)]
    return rows + odd


@pytest.mark.parametrize("values", [1 << 20, 900])               # one block, and many blocks of candidates and anchors
def test_negatives_equal_brute_force(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    rows = made_rows(900)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute(rows, 9)
    assert len(expected) > 500 and sorted(map(tuple, got.collect())) == expected


def test_bounds_hold_for_every_row_of_a_node():
    points = np.array([r[1] for r in made_rows(600)[:600]]) * 256
    anchors, space = points[:40], hard_negatives.augmented(points)
    def below(node):
        return node.rows if node.rows is not None else np.concatenate([below(c) for c in node.children])
    def check(node):
        rows = below(node)
        least, greatest = hard_negatives.score_bounds(anchors, node)
        exact = anchors @ points[rows].T
        assert (least <= exact.min(axis=1)).all() and (exact.max(axis=1) <= greatest).all()
        for child in node.children:
            assert child.radius <= node.radius
            check(child)
    tree = hard_negatives.cover_tree(space)
    check(tree)
    assert sorted(below(tree)) == list(range(600))


def test_repeated_ids_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.8, 0.0], 2), (2, [0.8, 0.0], 2)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = [tuple(r) for r in hard_negatives.mine(docs, F.col("vec_id") == 0).collect()]
    assert sorted(got) == sorted([(0, 1, 1, 2, 65536, 52224), (0, 1, 2, 2, 65536, 52224)] * 2)      # 204 * 256
    assert hard_negatives.mine(docs.limit(0), F.col("vec_id") == 0).count() == 0
