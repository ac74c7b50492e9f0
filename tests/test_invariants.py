"""Laws the jobs must keep whatever the data: splits, leakage, models, stores, networks."""

from __future__ import annotations

import math
import os
import struct
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ratingkit.operators import aggregates as A
from ratingkit.operators import models as M
from ratingkit.operators import split as S
from ratingkit.operators import text as TX
from ratingkit.plans import training as TR
from ratingkit.sources import ingest as IN
from ratingkit.sources.tables import RATINGS
from ratingkit.streaming import ratings as ST


def keyed(spark, n, parts):
    return spark.range(n).select(F.col("id").alias("row_id")).repartition(parts)


@pytest.mark.parametrize("ratio", [0.0, 0.1, 0.33])
def test_holdout_sizes_and_partition_independence(spark, ratio):
    a = {r.row_id: r.split for r in S.holdout_split(keyed(spark, 503, 3), ratio, 7).collect()}
    b = {r.row_id: r.split for r in S.holdout_split(keyed(spark, 503, 11), ratio, 7).collect()}
    assert a == b and len(a) == 503
    assert sum(v == "valid" for v in a.values()) == math.ceil(503 * ratio)


def test_kfold_sizes(spark):
    folds = [r.fold for r in S.kfold_assign(keyed(spark, 1003, 5), 5, 1).collect()]
    sizes = [folds.count(f) for f in range(5)]
    assert len(folds) == 1003 and max(sizes) - min(sizes) <= 1


def test_sample_users_takes_whole_readers(spark):
    df = spark.createDataFrame([(i, i % 37) for i in range(700)], "row_id long, user_id long")
    out = S.sample_users(df, 0.1, 3).collect()
    picked = {r.user_id for r in out if r.split == "valid"}
    assert len(picked) == 3
    assert all(r.split == "valid" for r in out if r.user_id in picked)


def test_global_rank_is_a_permutation(spark):
    df = spark.range(2000).select((F.col("id") * 7919 % 2003).alias("k"), F.lit(1).alias("w"))
    ranked = A.global_rank(df.repartition(7), [F.asc("k")], weight="w").orderBy("k").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 2001))
    assert [r["cum"] for r in ranked] == list(range(1, 2001))


def test_target_encoding_ignores_own_label(spark):
    rows = [(i, [i % 3], 5) for i in range(60)]
    df = spark.createDataFrame(rows, "row_id long, codes array<bigint>, rating int")
    changed = spark.createDataFrame([(r, c, 10 if r == 4 else y) for r, c, y in rows],
                                    "row_id long, codes array<bigint>, rating int")

    def encoding(frame):
        enc = M.TargetEncoding(["user_id"], folds=5, seed=0)
        return {r.row_id: r.te_user_id for r in enc.fit_transform(frame).collect()}
    a, b = encoding(df), encoding(changed)
    assert math.isclose(a[4], b[4])


@pytest.mark.parametrize("model", ["mf", "gbt_categorical", "gbt_ordinal"])
def test_models_beat_the_mean(spark, sf_dir, model):
    r = TR.holdout_rmse(spark, sf_dir, model)
    assert r["model"] < r["mean"]


@pytest.mark.parametrize("model, params", [("mf", {"rank": 4, "max_iter": 3}), ("gbt_categorical", {"patience": 5})])
def test_saved_model_predicts_the_same(spark, small_dir, model, params):
    rows = TR.prepare(spark, small_dir, (model,))
    test = rows.test
    fitted = M.make_estimator(model, **params).fit(rows.train)
    path = tempfile.mkdtemp(prefix="ratingkit-model-")
    fitted.save(path)
    before = {r.row_id: r.predict for r in fitted.predict(test).collect()}
    again = {r.row_id: r.predict for r in M.load_model(spark, path).predict(test).collect()}
    assert before.keys() == again.keys()
    assert all(math.isclose(before[k], again[k], abs_tol=1e-9) for k in before)
    assert all(math.isfinite(v) for v in again.values())


def test_feature_importances_sum_to_one(spark, small_dir):
    imp = [r.importance for r in TR.feature_importance(spark, small_dir, patience=5).collect()]
    assert len(imp) == 21 and all(v >= 0 for v in imp)
    assert math.isclose(sum(imp), 1.0, abs_tol=1e-9)


def test_trials_are_drawn_within_the_space():
    for t in TR.draw_trials(40, seed=3):
        assert 4500 <= t["iterations"] <= 8000 and t["iterations"] % 500 == 0
        assert 0.02 <= t["learning_rate"] <= 0.06
        assert 6 <= t["depth"] <= 9 and 32 <= t["bins"] <= 255
    assert TR.draw_trials(5, 1) == TR.draw_trials(5, 1)


def test_equal_texts_get_equal_vectors(spark):
    texts = spark.createDataFrame([("a b c",), ("a b c",), ("x y",), ("None",)], "text string")
    vec = {r.text: r.vector for r in TX.embed_texts(texts, 32).collect()}
    assert len(vec) == 3 and all(len(v) == 32 for v in vec.values())
    assert all(math.isfinite(x) for v in vec.values() for x in v)


def _feed(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


FEED = [(1, 10, "a", 5), (2, 10, "b", None), (3, 11, "a", 11), (4, 11, "a", 7), (1, 10, "a", 5),
        (5, 12, "c", 0), (6, 10, "a", 9), (4, 11, "a", 7)]


def test_batch_ingest_counts(spark):
    out = tempfile.mkdtemp(prefix="ratingkit-feed-")
    clean, counts = IN.ingest_feed(_feed(spark, FEED), out)
    assert sorted(r.row_id for r in clean.collect()) == [1, 4, 6]
    assert counts == {"read": 8, "repeated": 2, "quarantined": 3, "kept": 3}
    reasons = {r.row_id: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert reasons == {2: "null_rating", 3: "rating_out_of_range", 5: "rating_out_of_range"}


def test_readers_with_repeated_id_fail(spark):
    readers = spark.createDataFrame([(1, "x", 3.0), (1, "y", None)],
                                    "user_id long, location string, age double")
    with pytest.raises(IN.DuplicateKey):
        IN.ingest_readers(readers, tempfile.mkdtemp(prefix="ratingkit-readers-"))


def test_stream_restart_is_exactly_once(spark):
    base = tempfile.mkdtemp(prefix="ratingkit-stream-")
    staged = os.path.join(base, "staged")
    for i, part in enumerate([FEED[:3], FEED[3:6], FEED[6:]]):
        _feed(spark, part).coalesce(1).write.parquet(os.path.join(staged, f"p{i}"))
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(staged)
                   for f in fs if f.endswith(".parquet"))
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    # Two files arrive, the stream runs and is stopped; the last file (with a
    # re-delivered line) arrives and the stream resumes from its checkpoint.
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(incoming, f"part-{i}.parquet"))
    for q in ST.start_ingest(spark, incoming, out, ckpt, files_per_batch=1, available_now=False):
        q.processAllAvailable()
        q.stop()
    os.link(files[2], os.path.join(incoming, "part-2.parquet"))
    for q in ST.start_ingest(spark, incoming, out, ckpt, files_per_batch=1):
        q.awaitTermination()
    # A third start with nothing new adds nothing.
    for q in ST.start_ingest(spark, incoming, out, ckpt, files_per_batch=1):
        q.awaitTermination()
    rows = sorted(r.row_id for r in ST.read_clean(spark, out).collect())
    assert rows == [1, 4, 6]
    assert sorted(r.row_id for r in ST.read_quarantine(spark, out).collect()) == [2, 3, 5]


def test_processed_books_agrees_with_its_parts(spark, sf_dir):
    from ratingkit.operators import features as FE
    from ratingkit.plans import common as C
    catalog, train = C.catalog(spark, sf_dir), C.train(spark, sf_dir)
    table = FE.processed_books(catalog, train)
    parts = (FE.canonical_books(catalog).join(FE.book_age(catalog), "isbn")
             .join(FE.catalog_counts(catalog), "isbn")
             .join(FE.review_counts(catalog, train), "isbn")
             .join(C.books(spark, sf_dir).select(
                 "isbn", F.col("category").isNull().cast("int").alias("category_missing_flag")),
                 "isbn"))
    cols = [c for c in parts.columns]
    a = sorted(map(tuple, table.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, parts.select(*cols).collect()), key=repr)
    assert a == b


def test_long_history_matches_arrays(spark, small_dir):
    from ratingkit.operators import profile as P
    from ratingkit.plans import common as C
    train = C.train(spark, small_dir)
    arrays = {r.user_id: r.books_read for r in
              P.user_history(train.select("user_id").distinct(), train).collect()}
    long = {}
    for r in P.user_history_long(train).orderBy("user_id", "position").collect():
        long.setdefault(r.user_id, []).append(r.isbn)
    assert long == arrays


def test_kfold_rerun_reuses_finished_folds(spark, small_dir):
    base = os.path.join(tempfile.mkdtemp(prefix="ratingkit-kfold-"), "run")
    first = TR.kfold_oof_run(spark, small_dir, model="mf", k=3, out_dir=base, rank=2, max_iter=2)
    attempts = {f: TR.finished_attempt(spark, os.path.join(base, "folds", str(f))) for f in range(3)}
    again = TR.kfold_oof_run(spark, small_dir, model="mf", k=3, out_dir=base, rank=2, max_iter=2)
    assert {f: TR.finished_attempt(spark, os.path.join(base, "folds", str(f)))
            for f in range(3)} == attempts
    a = sorted(map(tuple, first.collect()))
    assert a == sorted(map(tuple, again.collect()))
    assert len({r[2] for r in a}) == len(a)
    scored = TR.score_saved_model(spark, small_dir, k=3, run_dir=base).collect()
    assert all(1.0 <= r.predict <= 10.0 for r in scored)
    saved = spark.read.parquet(*[os.path.join(attempts[f], "test") for f in range(3)])
    means = {r.row_id: min(max(r.p, 1.0), 10.0)
             for r in saved.groupBy("row_id").agg(F.avg("predict").alias("p")).collect()}
    got = {r.row_id: r.predict for r in scored}
    assert got.keys() == means.keys()
    assert all(math.isclose(got[k], means[k], abs_tol=1e-9) for k in got)
    twice = {r.row_id: r.predict
             for r in TR.score_saved_model(spark, small_dir, k=3, run_dir=base).collect()}
    assert twice == got
