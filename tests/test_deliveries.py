"""Refreshed readers against least squares one by one; forecasts against a loop over the deliveries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.operators.refresh import first_valid_copies, forecast_errors, refresh_readers, rolling_forecast
from ratingkit.plans import deliveries
from ratingkit.sources.tables import load, read_table


def kept_lines(feed):
    """The valid copy of the lowest delivery, per line."""
    lines = {}
    for r in sorted(feed.collect(), key=lambda r: r.delivery):
        if r.rating is not None and 1 <= r.rating <= 10:
            lines.setdefault(r.row_id, r)
    return lines


def test_refreshed_readers_solve_their_own_least_squares(spark, small_dir):
    feed, readers, books, heads = load(spark, small_dir, "feed_deliveries", "reader_factors", "book_factors", "factor_heads")
    head = next(h for h in heads.collect() if h.model == "gmf")
    stored, books, own = {r.user_id: r for r in readers.collect()}, {b.isbn: b for b in books.collect()}, {}
    for r in kept_lines(feed).values():
        own.setdefault(r.user_id, []).append(r)
    got = {r.user_id: r for r in deliveries.refresh_reader_factors(spark, small_dir).collect()}
    assert got.keys() == stored.keys() | own.keys()
    width = len(head["head"])
    for user, row in got.items():
        old, new = stored.get(user), own.get(user, [])
        assert row.n_new == len(new)
        if not new:
            assert row.bias == old.bias and row.factors == old.factors
            continue
        start = np.array([old.bias if old else 0.0, *((old and old.factors) or [0.0] * width)])
        q = np.array([(books[r.isbn].factors if r.isbn in books else None) or [0.0] * width for r in new])
        x = np.column_stack([np.full(len(new), float(head.use_bias)), q * head["head"]])
        y = np.array([r.rating - head.global_bias - head.use_bias * (books[r.isbn].bias if r.isbn in books else 0.0)
                      for r in new])
        # The penalty as further rows of an ordinary least-squares problem.
        want = np.linalg.lstsq(np.vstack([x, np.sqrt(10) * np.eye(width + 1)]),
                               np.concatenate([y, np.sqrt(10) * start]), rcond=None)[0]
        assert np.allclose([row.bias, *row.factors], want, atol=1e-8)


def test_readers_without_deliveries_stay(spark):
    readers = spark.createDataFrame([(1, 0.5, None), (2, 0.1, [1.0])], "user_id long, bias double, factors array<float>")
    books = spark.createDataFrame([], "isbn string, bias double, factors array<float>")
    none = spark.createDataFrame([], "user_id long, isbn string, rating int")
    got = refresh_readers(none, readers, books, 5.0, [1.0], True).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0.5, None), (2, 0, 0.1, [1.0])]


def looped_forecast(history, lines, damping=10.0):
    out = {}
    for number in sorted({r.delivery for r in lines}):
        known = history + [r for r in lines if r.delivery < number]
        mean = sum(r.rating for r in known) / len(known) if known else 5.5
        for r in (r for r in lines if r.delivery == number):
            parts = [[k.rating - mean for k in known if k[key] == r[key]] for key in ("user_id", "isbn")]
            out[r.row_id] = min(max(mean + sum(sum(p) / (len(p) + damping) for p in parts), 1.0), 10.0), mean
    return out


@pytest.mark.parametrize("with_history", [True, False])
def test_forecast_knows_only_earlier_deliveries(spark, with_history):
    rows = [(i, i % 4 + 1, i % 3, "abcde"[i * i % 5], i * 7 % 10 + 1) for i in range(60)]
    lines = spark.createDataFrame(rows, "row_id long, delivery int, user_id long, isbn string, rating int")
    history = lines.where("row_id % 5 = 0").select("user_id", "isbn", "rating").where(F.lit(with_history))
    want = looped_forecast(history.collect(), lines.collect())
    got = {r.row_id: (r.predict, r.baseline) for r in rolling_forecast(history, lines).collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[i], want[i]) for i in want)


def test_forecast_beats_the_mean(spark, sf_dir, tmp_path):
    rows = deliveries.rolling_backtest(spark, sf_dir, str(tmp_path / "out"))
    feed = read_table(spark, sf_dir, "feed_deliveries")
    assert {r.row_id: r.delivery for r in rows.collect()} == {i: r.delivery for i, r in kept_lines(feed).items()}
    total = forecast_errors(rows.withColumn("delivery", F.lit(0))).first()
    assert total.predict_rmse < total.baseline_rmse
    assert spark.read.parquet(str(tmp_path / "out" / "errors")).count() == rows.select("delivery").distinct().count()
    assert first_valid_copies(feed).count() == rows.count()
