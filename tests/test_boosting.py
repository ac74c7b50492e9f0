"""Boosting: its best split, its stopping rule, and the same errors from the finished model."""

import itertools
import math

import numpy as np
import pytest
from ratingkit.operators.models import CODE_FIELDS, TargetEncoding
from ratingkit.plans import training


def rows(spark, n=900, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)).round(3)
    y = 3 * (x[:, 0] > 0) + x[:, 1] * (x[:, 2] > 0.5) + rng.normal(size=n)
    return spark.createDataFrame(
        [(i, x[i].tolist(), float(y[i]), i % 5 == 0) for i in range(n)],
        "row_id long, features array<double>, label double, held_out boolean")


def trial(**changes):
    return {"iterations": 60, "learning_rate": 0.3, "depth": 3, "bins": 16, **changes}


def test_search_reports_the_rounds_of_each_trial(spark, small_dir):
    space = {**training.SEARCH_SPACE, "iterations": (5, 45, 20)}
    got = training.tune_search_budget(spark, small_dir, trials=6, patience=8, space=space).collect()
    assert [r.trial for r in got] == list(range(1, 7)) and sum(r.is_best for r in got) == 1
    assert all(r.rounds == min(r.iterations, r.best_round + 8) for r in got)
    assert min(r.valid_rmse for r in got) == next(r.valid_rmse for r in got if r.is_best)


def test_validation_curve_reaches_its_stopping_point(spark, small_dir):
    got = training.validation_curve(spark, small_dir, patience=15).collect()
    best, = [r for r in got if r.is_best]
    assert [r.iteration for r in got] == list(range(1, best.iteration + 16))
    assert all(r.valid_rmse >= best.valid_rmse for r in got)


def test_new_rows_are_encoded_by_narrow_rows(spark):
    codes = [[i % 3] * len(CODE_FIELDS) for i in range(12)]
    train = spark.createDataFrame([(i, i % 7 + 1, c) for i, c in enumerate(codes)],
                                  "row_id long, rating int, codes array<long>")
    encoder = TargetEncoding(["isbn", "language"], folds=2, smoothing=2.0)
    assert encoder.fit_transform(train).count() == 12
    new = spark.createDataFrame([(1, [2] * len(CODE_FIELDS)), (2, [9] * len(CODE_FIELDS))],
                                "row_id long, codes array<long>")
    got = encoder.apply(new)
    mean = sum(i % 7 + 1 for i in range(12)) / 12
    known = [i % 7 + 1 for i in range(12) if i % 3 == 2]
    want = {1: (sum(known) + 2 * mean) / (len(known) + 2), 2: mean}
    for row in got.collect():
        assert math.isclose(row.te_isbn, want[row.row_id]) and math.isclose(row.te_language, want[row.row_id])
    assert "pivotfirst" not in got._jdf.queryExecution().toString().lower()
