"""The model-ready feature table and the jobs that fit, validate and apply models."""

from __future__ import annotations

import json
import math
import os
import random
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..operators import clean as K
from ..operators import encode as E
from ..operators import evaluate as V
from ..operators import features as FE
from ..operators import models as M
from ..operators import split as S
from ..operators import text as TX
from ..session import hadoop_path, path_exists, run_folder, touch
from ..sources.tables import read_table
from . import common as C
from .ensemble import submission_name, write_submission
from .modeling import BOOK_FIELDS, ENCODED_ORDER, USER_FIELDS

EXTRA_FIELDS = ["title_norm", "author_norm", "canonical_id"]
CODE_ORDER = ENCODED_ORDER + EXTRA_FIELDS
NUMERIC_OUT = ["age", "year_of_publication_clipped", "age_of_book", "publisher_book_count",
               "publisher_review_count", "author_book_count", "author_review_count",
               "title_count"]
CLUSTERS = ["category_cluster", "summary_cluster", "title_cluster", "category_missing_flag"]
COUNT_COLS = ["publisher_book_count", "publisher_review_count", "author_book_count",
              "author_review_count", "title_count"]


def book_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared book columns plus the processed-book columns the models use.

    Both come from one de-duplicated catalog: the prepared columns ride along
    through the derived-column joins.
    """
    books = C.books(spark, data_dir).checkpoint()
    return FE.derived_book_columns(books, C.train(spark, data_dir),
                                   carry=K.book_feature_cols(books)).drop(
        "category_missing_flag")


def book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text clusters of each catalog book, and whether its category is missing; written once."""
    books = C.books(spark, data_dir).checkpoint()
    missing = books.select("isbn", F.col("category").isNull().cast("int").alias("category_missing_flag"))
    return C.write_parquet(TX.text_clusters(books).join(missing, "isbn"), None, "book_clusters")


def feature_table(spark: SparkSession, data_dir: str, validate: bool = False,
                  vocab: DataFrame | None = None, clusters: DataFrame | None = None):
    """(features, vocabulary): one row per training and request row_id.

    With a saved ``vocab``, only the requests are returned, coded as they were
    when it was built.

    ``codes`` holds the codes of the twelve context fields followed by the
    normalized title, normalized author and canonical edition, then, if given,
    the book's ``clusters`` (-1 for a book without any).  Codes are computed per
    reader and per book and joined to the rows once per side.
    """
    if validate:
        for name in ["book_ratings", "rating_requests", "readers", "book_catalog"]:
            read_table(spark, data_dir, name, validate=True)
    facts = E.union_splits(C.train(spark, data_dir), C.requests(spark, data_dir))
    if vocab is not None:
        facts = facts.where("split = 'test'")
    users = K.prepare_users(C.readers(spark, data_dir))
    book_carry, books = ["year_of_publication_clipped", "age_of_book", *COUNT_COLS], book_dimension(spark, data_dir)
    if clusters is not None:
        books, book_carry = books.join(clusters, "isbn", "left"), book_carry + CLUSTERS
    coded, vocab = E.encode_by_dimension(
        facts, users, books, USER_FIELDS, BOOK_FIELDS + EXTRA_FIELDS,
        keep=["row_id", "split", "rating"], user_carry=["age"], book_carry=book_carry, vocab=vocab)
    feats = coded.select(
        "row_id", "split", "rating",
        F.array(*[F.col(f) for f in CODE_ORDER], *[F.coalesce(F.col(c).cast("long"), F.lit(-1).cast("long"))
                                                   for c in CLUSTERS if clusters is not None]).alias("codes"),
        "age", "year_of_publication_clipped", "age_of_book",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLS])
    return feats.select("row_id", "split", "rating", "codes", *NUMERIC_OUT), vocab


def context_feature_table(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The data-loading job: validate inputs, write the vocabulary and the feature table."""
    base = out_dir or run_folder(spark, "features")
    feats, vocab = feature_table(spark, data_dir, validate=True)
    vocab.write.mode("errorifexists").parquet(os.path.join(base, "vocabulary"))
    feats.write.mode("errorifexists").partitionBy("split").parquet(os.path.join(base, "features"))
    out = spark.read.parquet(os.path.join(base, "features"))
    return out.select("row_id", "split", "rating", "codes", *NUMERIC_OUT)


class Prepared(NamedTuple):
    """Training rows and requests, and what their codes were made from."""

    train: DataFrame
    test: DataFrame
    vocab: DataFrame
    clusters: DataFrame | None


ID_FIELDS = ["user_id", "isbn"]


def id_vocabulary(train: DataFrame) -> DataFrame:
    """Codes of the readers and books with training ratings."""
    return E.build_vocab(train, ID_FIELDS)


def with_id_codes(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """The rows with ``codes`` of reader and book; those without a rating share the first free code."""
    ids = rows.select("*", *[F.col(f).alias(f"_{f}_as_given") for f in ID_FIELDS])
    kept = [c for c in ids.columns if c not in ID_FIELDS]
    return E.label_encode(ids, vocab, ID_FIELDS, keep=kept).select(
        *[F.col(f"_{f}_as_given").alias(f) if f in ID_FIELDS else F.col(f) for f in rows.columns],
        F.array(*ID_FIELDS).alias("codes"))


def prepare(spark: SparkSession, data_dir: str, models: tuple[str, ...] = ()) -> Prepared:
    """The rows for the named models.

    Matrix factorization needs the codes of reader and book only, and only one
    model needs the books' text clusters.
    """
    if models and set(models) == {"mf"}:
        train = C.train_table(spark, data_dir)
        vocab = id_vocabulary(train).checkpoint()
        return Prepared(with_id_codes(train, vocab).checkpoint(),
                        with_id_codes(C.requests(spark, data_dir), vocab), vocab, None)
    clusters = book_clusters(spark, data_dir) if "gbt_categorical" in models else None
    feats, vocab = feature_table(spark, data_dir, clusters=clusters)
    feats = feats.checkpoint()
    return Prepared(feats.where("split = 'train'"), feats.where("split = 'test'"), vocab, clusters)


def _finite_clamped(pred_col: str, fallback: float, lo: float = 1.0, hi: float = 10.0):
    p = F.col(pred_col)
    safe = F.when(p.isNull() | F.isnan(p), F.lit(fallback)).otherwise(p)
    return N.clip(safe, lo, hi)


def fit_and_predict(spark: SparkSession, data_dir: str, model: str, **params) -> DataFrame:
    rows = prepare(spark, data_dir, (model,))
    fitted = M.make_estimator(model, **params).fit(rows.train)
    return fitted.predict(rows.test).select("row_id", "predict")


def fit_mf(spark: SparkSession, data_dir: str, rank: int = 32) -> DataFrame:
    return fit_and_predict(spark, data_dir, "mf", rank=rank)


def fit_fm(spark: SparkSession, data_dir: str, factors: int = 16) -> DataFrame:
    return fit_and_predict(spark, data_dir, "fm", factors=factors)


def fit_gbt_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_predict(spark, data_dir, "gbt_categorical")


def fit_gbt_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_predict(spark, data_dir, "gbt_ordinal")


def _with_holdout(train: DataFrame, ratio: float, seed: int) -> DataFrame:
    """Training rows with a ``_hold`` column: 'valid' for the seeded hold-out."""
    split = S.holdout_split(train, ratio, seed).withColumnRenamed("split", "_hold")
    return train.join(split, "row_id").checkpoint()


def _holdout_errors(data: DataFrame, model: str, **params) -> dict:
    """RMSE of a model and of the training mean on rows split by ``_with_holdout``."""
    fit_rows = data.where("_hold = 'train'").drop("_hold")
    valid = data.where("_hold = 'valid'").drop("_hold")
    fitted = M.make_estimator(model, **params).fit(fit_rows)
    mean = fit_rows.agg(F.avg("rating")).first()[0]
    scored = fitted.predict(valid)
    err = _finite_clamped("predict", mean) - F.col("rating")
    r = scored.agg(F.sqrt(F.avg(err * err)).alias("model"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean")).first()
    return {"model": r["model"], "mean": r["mean"]}


def holdout_rmse(spark: SparkSession, data_dir: str, model: str, ratio: float = 0.1,
                 seed: int = 0, **params) -> dict:
    """RMSE of a model and of the training mean on a seeded hold-out of training rows."""
    return _holdout_errors(_with_holdout(prepare(spark, data_dir, (model,)).train, ratio, seed), model, **params)


def model_holdout_report(spark: SparkSession, data_dir: str,
                         models=("mf", "fm", "gbt_categorical", "gbt_ordinal"),
                         ratio: float = 0.1, seed: int = 0) -> DataFrame:
    """Hold-out RMSE of each model next to that of predicting the training mean.

    All models but matrix factorization, which needs less, share one feature table.
    """
    rows, data = [], {}
    for name in models:
        group = tuple(m for m in models if (m == "mf") == (name == "mf"))
        if group not in data:
            data[group] = _with_holdout(prepare(spark, data_dir, group).train, ratio, seed)
        r = _holdout_errors(data[group], name)
        rows.append((name, float(r["model"]), float(r["mean"])))
    return spark.createDataFrame(rows, "model string, valid_rmse double, mean_rmse double")


def save_model(fitted: M.FittedModel, rows: Prepared, path: str) -> None:
    """Save a model with the vocabulary and the text clusters that its inputs are coded by."""
    fitted.save(path)
    rows.vocab.write.mode("errorifexists").parquet(os.path.join(path, "vocabulary"))
    if rows.clusters is not None:
        rows.clusters.write.mode("errorifexists").parquet(os.path.join(path, "clusters"))


def run_spec(train: DataFrame, test: DataFrame, model: str, k: int, seed: int, params: dict) -> dict:
    """What a fold's results depend on: the settings and a fingerprint of the inputs."""
    marks = {}
    for name, rows in (("train", train), ("test", test)):
        hashed = F.xxhash64(*rows.columns).cast("decimal(38,0)")
        n, total = rows.agg(F.count(F.lit(1)), F.sum(hashed)).first()
        marks[name] = f"{n} {total}"
    return {"model": model, "k": k, "seed": seed, "params": {a: params[a] for a in sorted(params)}, **marks}


def train_predict_submission(spark: SparkSession, data_dir: str, model: str = "mf",
                             out_dir: str | None = None, **params) -> DataFrame:
    """Fit one model, save it, predict every request and write the submission."""
    base = out_dir or run_folder(spark, "train_predict")
    rows = prepare(spark, data_dir, (model,))
    train, test = rows.train, rows.test
    fitted = M.make_estimator(model, **params).fit(train)
    save_model(fitted, rows, os.path.join(base, "model"))
    mean = train.agg(F.avg("rating")).first()[0]
    pred = fitted.predict(test).select("row_id", _finite_clamped("predict", mean).alias("rating"))
    sub = (C.requests(spark, data_dir).select("row_id", "user_id", "isbn")
           .join(pred, "row_id", "left")
           .select("row_id", "user_id", "isbn",
                   F.coalesce("rating", N.clip(F.lit(mean), 1.0, 10.0)).alias("rating")))
    return write_submission(sub, base, submission_name(model))


def kfold_oof_run(spark: SparkSession, data_dir: str, model: str = "mf", k: int = 5,
                  seed: int = 0, out_dir: str | None = None, prepared=None,
                  **params) -> DataFrame:
    """Out-of-fold predictions for every training row and fold-averaged requests.

    Each fold's fitted model, held-out predictions and request predictions
    are written into a fresh attempt folder under ``out_dir/folds/<f>``,
    marked finished at the end.  A rerun with the same folder, model,
    parameters and input reuses the finished attempts and fits only the
    missing folds; nothing written before is rewritten or removed.
    """
    base = out_dir or run_folder(spark, "kfold")
    rows = prepared or prepare(spark, data_dir, (model,))
    train, test = rows.train, rows.test
    spec = run_spec(train, test, model, k, seed, params)
    folds = S.kfold_assign(train, k, seed)
    data = train.join(folds, "row_id").checkpoint()
    attempts = []
    for f in range(k):
        fold_root = os.path.join(base, "folds", str(f))
        done = finished_attempt(spark, fold_root, spec)
        if done is None:
            done = os.path.join(fold_root, f"attempt-{uuid.uuid4().hex}")
            fitted = M.make_estimator(model, **params).fit(
                data.where(F.col("fold") != f).drop("fold"))
            save_model(fitted, rows, os.path.join(done, "model"))
            held = data.where(F.col("fold") == f)
            fitted.predict(held).select("row_id", F.lit(f).alias("fold"), "predict").write.mode(
                "errorifexists").parquet(os.path.join(done, "oof"))
            fitted.predict(test).select("row_id", F.lit(f).alias("fold"), "predict").write.mode(
                "errorifexists").parquet(os.path.join(done, "test"))
            spark.createDataFrame([(json.dumps(spec),)], "value string").write.text(os.path.join(done, "spec"))
            touch(spark, os.path.join(done, "_DONE"))
        attempts.append(done)
    oof_pred = spark.read.parquet(*[os.path.join(a, "oof") for a in attempts])
    test_pred = spark.read.parquet(*[os.path.join(a, "test") for a in attempts])
    lines = C.train(spark, data_dir).select("row_id", "user_id", "isbn", "rating")
    oof = (lines.join(oof_pred, "row_id")
           .select(F.lit(model).alias("model"), F.col("fold").cast("int"), "row_id", "user_id",
                   "isbn", "rating", "predict"))
    oof_dir = os.path.join(base, f"oof-{uuid.uuid4().hex}")
    oof.write.mode("errorifexists").partitionBy("model").parquet(oof_dir)
    mean = train.agg(F.avg("rating")).first()[0]
    avg = test_pred.groupBy("row_id").agg(F.avg("predict").alias("predict"))
    sub = (C.requests(spark, data_dir).select("row_id", "user_id", "isbn")
           .join(avg, "row_id", "left")
           .select("row_id", "user_id", "isbn", _finite_clamped("predict", mean).alias("rating")))
    write_submission(sub, os.path.join(base, "submissions", uuid.uuid4().hex),
                     submission_name(model, k))
    return spark.read.parquet(oof_dir).select(
        "model", "fold", "row_id", "user_id", "isbn", "rating", "predict")


def kfold_test_predictions(spark: SparkSession, run_dir: str, k: int, spec: dict | None = None) -> DataFrame:
    """(fold, row_id, predict) of the request predictions of a finished K-fold run."""
    paths = []
    for f in range(k):
        done = finished_attempt(spark, os.path.join(run_dir, "folds", str(f)), spec)
        if done is None:
            raise FileNotFoundError(f"fold {f} of {run_dir} is not finished")
        paths.append(os.path.join(done, "test"))
    return spark.read.parquet(*paths)


def ensemble_run(spark: SparkSession, data_dir: str,
                 models=("mf", "fm", "gbt_categorical"), k: int = 5, seed: int = 0,
                 out_dir: str | None = None) -> DataFrame:
    """K-fold runs of several models, blend weights from their OOF rows, blended submission.

    One row per model: its out-of-fold RMSE, its blend weight and the
    blended out-of-fold RMSE.  The blended, clamped request predictions are
    written as a submission next to the per-model runs.
    """
    base = out_dir or run_folder(spark, "ensemble")
    prepared = prepare(spark, data_dir, tuple(models))
    oofs, tests = None, None
    for name in models:
        run = os.path.join(base, name)
        o = kfold_oof_run(spark, data_dir, model=name, k=k, seed=seed, out_dir=run,
                          prepared=prepared)
        spec = run_spec(*prepared[:2], name, k, seed, {})
        t = kfold_test_predictions(spark, run, k, spec).select(F.lit(name).alias("model"), "fold",
                                                         "row_id", "predict")
        oofs = o if oofs is None else oofs.unionByName(o)
        tests = t if tests is None else tests.unionByName(t)
    names = sorted(models)
    aligned = V.align_oof(oofs, names).checkpoint()
    rows = V.complete_rows(aligned, names, drop_mismatch=True)
    weights = V.blend_weights(aligned, names, drop_mismatch=True).checkpoint()
    w = {r.model: r.weight for r in weights.collect()}
    sub = V.weighted_blend_submission(tests, C.requests(spark, data_dir), w)
    write_submission(sub, os.path.join(base, "submissions"), submission_name("ensemble", k))
    return (V.model_rmse(rows, names).join(weights, "model")
            .select("model", F.col("model_rmse").alias("oof_rmse"), "weight",
                    F.col("rmse").alias("blend_rmse")))


def finished_attempt(spark: SparkSession, fold_root: str, spec: dict | None = None) -> str | None:
    """The first finished attempt of a fold that was run with the settings in ``spec``, or None."""
    fs, root = hadoop_path(spark, fold_root)
    if not fs.exists(root):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(root))
    for name in names:
        path = os.path.join(fold_root, name)
        if name.startswith("attempt-") and path_exists(spark, os.path.join(path, "_DONE")):
            own = json.loads(spark.read.text(os.path.join(path, "spec")).first()[0]) if spec else {}
            if all(own.get(key) == value for key, value in (spec or {}).items()):
                return path
    return None


def score_saved_models(spark: SparkSession, data_dir: str, model_dirs: list[str]) -> DataFrame:
    """Mean of the saved models' predictions per request, clamped; no fitting.

    The models must be of one run. The requests are coded by the vocabulary
    saved with them, so new readers and books change no other prediction.
    """
    vocab = spark.read.parquet(os.path.join(model_dirs[0], "vocabulary"))
    saved = os.path.join(model_dirs[0], "clusters")
    clusters = spark.read.parquet(saved) if path_exists(spark, saved) else None
    if {r["field"] for r in vocab.select("field").distinct().collect()} == set(ID_FIELDS):
        test = with_id_codes(C.requests(spark, data_dir), vocab)
    else:
        test = feature_table(spark, data_dir, vocab=vocab, clusters=clusters)[0].checkpoint()
    preds = None
    for path in model_dirs:
        p = M.load_model(spark, path).predict(test).select("row_id", "predict")
        preds = p if preds is None else preds.unionByName(p)
    return (preds.groupBy("row_id").agg(F.avg("predict").alias("predict"))
            .select("row_id", N.clip("predict", 1.0, 10.0).alias("predict")))


def score_saved_model(spark: SparkSession, data_dir: str, model: str = "mf", k: int = 5,
                      run_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Reload the fold models of a K-fold run, score the requests, write the submission.

    Without ``run_dir`` a K-fold run is made first so there are models to load.
    The submission is written to ``out_dir`` (a fresh run folder by default)
    and read back, so the returned rows are the ones on disk.
    """
    if run_dir is None:
        run_dir = run_folder(spark, "kfold")
        kfold_oof_run(spark, data_dir, model=model, k=k, out_dir=run_dir)
    dirs = []
    for f in range(k):
        done = finished_attempt(spark, os.path.join(run_dir, "folds", str(f)), {"model": model, "k": k})
        if done is None:
            raise FileNotFoundError(f"fold {f} of {run_dir} has no finished model")
        dirs.append(os.path.join(done, "model"))
    sub = score_saved_models(spark, data_dir, dirs)
    base = out_dir or run_folder(spark, "submissions")
    name = submission_name(model, k)
    return write_submission(sub, base, name)


def feature_importance(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Importance of each input of the categorical boosted model (sums to 1)."""
    est = M.GBTCategorical(**params)
    fitted = est.fit(prepare(spark, data_dir, ("gbt_categorical",)).train)
    names = est.feature_names()
    return spark.createDataFrame(list(zip(names, fitted.model.importance(len(names)))),
                                 "feature string, importance double")


def _boosted_on_holdout(spark: SparkSession, data_dir: str, seed: int, patience: int, trials: list[dict] | None = None):
    """Models fitted on nine tenths of the training rows and stopped by the last tenth."""
    data = _with_holdout(prepare(spark, data_dir, ("gbt_categorical",)).train, 0.1, seed)
    return M.GBTCategorical(seed=seed, patience=patience).boost(
        data.where("_hold = 'train'").drop("_hold"), data.where("_hold = 'valid'").drop("_hold"), trials)[1]


def validation_curve(spark: SparkSession, data_dir: str, patience: int = 100, seed: int = 0) -> DataFrame:
    """Validation RMSE of the first i trees of a boosted model, for every round until patience ends it."""
    model, = _boosted_on_holdout(spark, data_dir, seed, patience)
    return spark.createDataFrame([(i, v, i == model.best_round) for i, v in enumerate(model.curve, 1)],
                                 "iteration int, valid_rmse double, is_best boolean")


SEARCH_SPACE = {"iterations": (4500, 8000, 500), "learning_rate": (0.02, 0.06),
                "depth": (6, 9), "bins": (32, 255)}


def draw_trials(trials: int, seed: int, space: dict = SEARCH_SPACE) -> list[dict]:
    rng = random.Random(seed)
    lo, hi, step = space["iterations"]
    out = []
    for t in range(1, trials + 1):
        out.append({
            "trial": t,
            "iterations": rng.randrange(lo, hi + 1, step),
            "learning_rate": math.exp(rng.uniform(math.log(space["learning_rate"][0]),
                                                  math.log(space["learning_rate"][1]))),
            "depth": rng.randint(*space["depth"]),
            "bins": rng.randint(*space["bins"]),
        })
    return out


def tune_search_budget(spark: SparkSession, data_dir: str, trials: int = 40, seed: int = 0,
                       space: dict = SEARCH_SPACE, patience: int = 100) -> DataFrame:
    """Random search over boosting parameters, with the rounds that each trial took.

    Every trial adds one tree a round until its drawn ``iterations``, or until
    ``patience`` rounds in a row bring no strict improvement on the 10% hold-out.
    All trials are boosted side by side.
    """
    draws = draw_trials(trials, seed, space)
    models = _boosted_on_holdout(spark, data_dir, seed, patience, draws)
    scores = [min(m.curve) for m in models]
    best = scores.index(min(scores))
    return spark.createDataFrame(
        [(t["trial"], t["iterations"], t["learning_rate"], t["depth"], t["bins"], m.rounds, m.best_round, score, i == best)
         for i, (t, m, score) in enumerate(zip(draws, models, scores))],
        "trial int, iterations int, learning_rate double, depth int, bins int, rounds int, best_round int, "
        "valid_rmse double, is_best boolean")


def tune_search(spark: SparkSession, data_dir: str, trials: int = 40, seed: int = 0,
                space: dict = SEARCH_SPACE) -> DataFrame:
    """Random search: each trial's parameters and its lowest RMSE on the 10% hold-out.

    ``iterations`` is the most rounds a trial may take; see ``tune_search_budget``.
    """
    return tune_search_budget(spark, data_dir, trials, seed, space).drop("rounds", "best_round")
