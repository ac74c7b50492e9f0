"""Mined negatives against a plain ranking of all rows, with odd rows among them."""

import numpy as np
from pyspark.sql import functions as F

from ratingkit.llm import hard_negatives
from ratingkit.llm.hard_negatives import mine_hard_negatives
from ratingkit.llm.strassen import multiply

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def ranked(rows, positives=5, negatives=5):
    """The definition, row by row."""
    out = []
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    for anchor, own, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(own @ v), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for a, b, c in [(1, 1, 1), (65, 130, 67), (128, 64, 200), (0, 64, 64)]:
        for most in (10, 2 ** 28):
            x, y = rng.integers(-most, most, (a, b)), rng.integers(-most, most, (b, c))
            assert np.array_equal(multiply(x, y), x @ y)


def test_same_as_ranking_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + rng.normal(size=8) * 0.4).tolist(), int(rng.integers(3))) for i in range(200)]
    rows += [(200 + i, rows[7][1], i % 3) for i in range(60)]
    odd = [(1000, None, 1), (1010, [1.0, None] * 4, 1), (1020, [float("nan")] * 8, 1), (1030, [float("inf")] * 8, 1),
           (1040, [1e30] * 8, 1), (1050, [1.0] * 8, None), (None, [1.0] * 8, 1), rows[3]]
    table = spark.createDataFrame([(*r, "extra") for r in rows + odd], SCHEMA)
    got = None
    for tile in (8192, 50):
        monkeypatch.setattr(hard_negatives, "TILE", tile)
        found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        got = sorted(map(tuple, found.collect()))
        assert got == ranked(rows)
    assert got


def test_no_rows_and_vectors_of_other_lengths(spark):
    table = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0, 5.0], 1, ""), (2, [0.9, 7.0], 2, ""), (3, [], 2, "")],
                                  SCHEMA)
    got = mine_hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
