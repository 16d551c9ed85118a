"""Mined negatives against a comparison of every anchor with all rows.  The vectors are made up for the test."""

import numpy as np
import pytest

from barsmith.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>, id int, block string, score double"
NONE = [None, "x", None]


def brute_force(rows, n_positives=5, n_negatives=3):
    rows = [(i, label, np.array(v)) for i, label, v in rows if label is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for a, label, anchor in rows:
        if a % 3:
            continue
        scored = sorted((-int(v @ anchor), i, other) for i, other, v in rows if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            out += [(a, p, k + 1, i, -positive, -negative) for k, (negative, i, _) in enumerate(fits[:n_negatives])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1 << 16, 1 << 14), (40, 20)])
def test_equals_comparing_all(spark, monkeypatch, blocks):
    monkeypatch.setattr(mining, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", blocks[1])
    monkeypatch.setattr(mining, "STEP", 16)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 7)) * 40
    rows = [(i, int(rng.integers(4)), np.floor(centers[i % 12] + rng.normal(size=7) * 15).tolist()) for i in range(300)]
    rows += [(1000 + i, i % 4, rows[0][2]) for i in range(60)]  # many copies: ties
    rows += [(2001, None, [1.0] * 7), (2004, 1, None), (2007, 1, [1.0] * 6 + [float("nan")]), (2010, 1, [None] + [1.0] * 6), (2013, 9, [0.0] * 7)]
    table = spark.createDataFrame([(*r, *NONE) for r in [*rows, rows[5]]], SCHEMA).repartition(3)
    got = mining.hard_negatives(table, "vec_id % 3 = 0").collect()
    assert sorted(tuple(int(v) for v in r) for r in got) == brute_force(rows)
    assert mining.hard_negatives(table, "vec_id < 0").count() == mining.hard_negatives(table.limit(0), "true").count() == 0


def test_search_visits_cells_by_a_true_bound():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 8)) + 3 * rng.normal(size=(10, 8))[rng.integers(10, size=2000)]
    index = mining.MultiIndex(vectors, (mining.codebook(vectors[:, :4].copy(), 8), mining.codebook(vectors[:, 4:].copy(), 8)))
    for anchor in vectors[:20]:
        steps = list(index.search(anchor))
        assert sorted(np.concatenate([rows for rows, *_ in steps])) == list(range(2000))
        for k, (_, _, bound) in enumerate(steps[:-1]):
            assert max(scores.max() for _, scores, _ in steps[k + 1 :]) <= bound
