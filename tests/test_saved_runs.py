"""Saved models, reused folds, blend weights and CSV text."""

import os

import numpy as np
from pyspark.sql import functions as F
from ratingkit.plans import training


def test_new_requests_change_no_saved_prediction(spark, small_dir, tmp_path):
    run, tables = str(tmp_path / "run"), tmp_path / "tables"
    training.kfold_oof_run(spark, small_dir, model="mf", k=2, out_dir=run, rank=2, max_iter=2)
    score = lambda folder: {r.row_id: r.predict for r in training.score_saved_model(
        spark, str(folder), k=2, run_dir=run).collect()}
    before = score(small_dir)
    tables.mkdir()
    for name in os.listdir(small_dir):
        if name != "rating_requests.parquet":
            os.symlink(os.path.join(small_dir, name), tables / name)
    requests = spark.read.parquet(os.path.join(small_dir, "rating_requests.parquet"))
    # A made-up reader and book that sort before all known ones.
    new = requests.limit(1).select(F.lit(-1).cast("long").alias("row_id"), F.lit(-5).cast("long").alias("user_id"),
                                   F.lit("0000000000").alias("isbn"), "rating")
    requests.unionByName(new).write.parquet(str(tables / "rating_requests.parquet"))
    after = score(tables)
    assert len(after) == len(before) + 1
    assert all(abs(after[i] - p) < 1e-9 for i, p in before.items())


def test_folds_are_reused_only_for_the_same_run(spark, small_dir, tmp_path):
    run = str(tmp_path / "run")
    rows = lambda rank, seed: {r.row_id: (r.fold, r.predict) for r in training.kfold_oof_run(
        spark, small_dir, model="mf", k=2, seed=seed, out_dir=run, rank=rank, max_iter=2).collect()}
    first = rows(2, 0)
    assert rows(3, 0) != first and rows(2, 1) != first
    assert rows(2, 0) == first


def test_holdout_report_prepares_one_table_for_models_of_the_same_inputs(spark, monkeypatch):
    prepared = []

    def prepare(spark, data_dir, models=()):
        prepared.append(models)
        return training.Prepared(models, None, None, None)
    monkeypatch.setattr(training, "prepare", prepare)
    monkeypatch.setattr(training, "_with_holdout", lambda train, ratio, seed: train)
    monkeypatch.setattr(training, "_holdout_errors", lambda data, model: {"model": len(data), "mean": model in data})
    got = training.model_holdout_report(spark, "").collect()
    assert prepared == [("mf",), ("fm", "gbt_categorical", "gbt_ordinal")]
    assert [tuple(r) for r in got] == [("mf", 1, 1), ("fm", 3, 1), ("gbt_categorical", 3, 1), ("gbt_ordinal", 3, 1)]
