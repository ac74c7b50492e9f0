"""Rating models fitted and applied as distributed Spark jobs.

Every model takes the model-ready feature table (``row_id``, ``rating``,
``codes`` array of field codes and numeric columns) and produces a
``predict`` column for any rows, unseen readers and books included.

* ``mf``: damped reader and book biases, then MLlib ALS on the residuals.
* ``fm``: MLlib factorization machine over one-hot field codes.
* ``gbt_categorical``: out-of-fold smoothed target means of the categorical
  fields plus numeric columns, fed to gradient-boosted trees.
* ``gbt_ordinal``: gradient-boosted trees on field codes read as numbers.

Both boosted models add trees until an inner tenth of the training rows has not
improved for 100 rounds, and keep those up to the best round.

Fitted models save to and load from a folder, so fold models can score new
requests without refitting.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import FMRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import Boosted, boost
from .split import holdout_split

# Positions of the fields inside the ``codes`` array of the feature table.
CODE_FIELDS = ["user_id", "isbn", "age_range", "publication_range", "location_country",
               "location_state", "location_city", "book_title", "book_author", "publisher",
               "language", "category", "title_norm", "author_norm", "canonical_id",
               "category_cluster", "summary_cluster", "title_cluster", "category_missing_flag"]
CONTEXT_FIELDS = CODE_FIELDS[:12]
BOOSTED_CATEGORICAL = ["user_id", "isbn", "location_country", "location_state",
                       "location_city", "book_title", "book_author", "publisher", "language",
                       "category_cluster", "summary_cluster", "title_cluster", "category_missing_flag"]
NUMERIC_COLS = ["age", "age_of_book", "year_of_publication_clipped", "publisher_book_count",
                "publisher_review_count", "author_book_count", "author_review_count",
                "title_count"]


def code(field: str):
    return F.col("codes").getItem(CODE_FIELDS.index(field))


def with_codes(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.select("*", *[code(f).cast("double").alias(f"c_{f}") for f in fields])


class FittedModel:
    kind = ""

    def predict(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def save(self, path: str) -> None:
        raise NotImplementedError


# ------------------------------------------------------------------ biased MF

class FittedMF(FittedModel):
    kind = "mf"

    def __init__(self, mu: float, user_bias: DataFrame, item_bias: DataFrame,
                 als: ALSModel | None):
        self.mu, self.user_bias, self.item_bias, self.als = mu, user_bias, item_bias, als

    def predict(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_u", code("user_id").cast("int")).withColumn(
            "_i", code("isbn").cast("int"))
        out = (keyed.join(self.user_bias, "_u", "left").join(self.item_bias, "_i", "left"))
        if self.als is not None:
            out = self.als.transform(out)
            latent = F.nanvl(F.col("_als"), F.lit(0.0))
        else:
            latent = F.lit(0.0)
        pred = (F.lit(self.mu) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0))
                + F.coalesce(latent, F.lit(0.0)))
        keep = [c for c in df.columns]
        return out.select(*keep, pred.cast("double").alias("predict"))

    def save(self, path: str) -> None:
        self.user_bias.write.mode("errorifexists").parquet(os.path.join(path, "user_bias"))
        self.item_bias.write.mode("errorifexists").parquet(os.path.join(path, "item_bias"))
        if self.als is not None:
            self.als.write().save(os.path.join(path, "als"))
        spark = self.user_bias.sparkSession
        spark.createDataFrame([(json.dumps({"kind": self.kind, "mu": self.mu,
                                            "als": self.als is not None}),)], "meta string"
                              ).write.mode("errorifexists").json(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark, path: str, meta: dict) -> "FittedMF":
        als = ALSModel.load(os.path.join(path, "als")) if meta["als"] else None
        return cls(meta["mu"], spark.read.parquet(os.path.join(path, "user_bias")),
                   spark.read.parquet(os.path.join(path, "item_bias")), als)


class BiasedMF:
    """Global mean + damped reader and book biases + ALS factors of the residual."""

    def __init__(self, rank: int = 32, reg: float = 0.1, max_iter: int = 10,
                 damping: float = 5.0, seed: int = 0):
        self.rank, self.reg, self.max_iter, self.damping, self.seed = (
            rank, reg, max_iter, damping, seed)

    def fit(self, train: DataFrame) -> FittedMF:
        rows = train.select(code("user_id").cast("int").alias("_u"),
                            code("isbn").cast("int").alias("_i"),
                            F.col("rating").cast("double").alias("r"))
        rows = rows.checkpoint()
        mu = rows.agg(F.avg("r")).first()[0]
        lam = float(self.damping)
        item_bias = (rows.groupBy("_i").agg((F.sum(F.col("r") - mu) / (F.count(F.lit(1)) + lam))
                                            .alias("_bi"))).checkpoint()
        with_bi = rows.join(item_bias, "_i")
        user_bias = (with_bi.groupBy("_u")
                     .agg((F.sum(F.col("r") - mu - F.col("_bi")) / (F.count(F.lit(1)) + lam))
                          .alias("_bu"))).checkpoint()
        resid = (with_bi.join(user_bias, "_u")
                 .select("_u", "_i", (F.col("r") - mu - F.col("_bi") - F.col("_bu")).alias("_res")))
        als = None
        if self.rank > 0:
            als = (ALS(rank=self.rank, regParam=self.reg, maxIter=self.max_iter, userCol="_u",
                       itemCol="_i", ratingCol="_res", seed=self.seed,
                       coldStartStrategy="nan", nonnegative=False)
                   .setPredictionCol("_als").fit(resid))
        return FittedMF(float(mu), user_bias, item_bias, als)


# ------------------------------------------------------- pipeline-based models

class FittedPipeline(FittedModel):
    def __init__(self, kind: str, model: PipelineModel, fallback: float, offset: float = 0.0):
        self.kind, self.model, self.fallback, self.offset = kind, model, fallback, offset

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(with_codes(df, CONTEXT_FIELDS))
        raw = F.col("_pred") + F.lit(self.offset)
        pred = F.coalesce(F.nanvl(raw, F.lit(self.fallback)), F.lit(self.fallback))
        return out.select(*df.columns, pred.cast("double").alias("predict"))

    def save(self, path: str) -> None:
        self.model.write().save(os.path.join(path, "pipeline"))
        meta = {"kind": self.kind, "fallback": self.fallback, "offset": self.offset}
        SparkSession.getActiveSession().createDataFrame(
            [(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(
            os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark, path: str, meta: dict) -> "FittedPipeline":
        model = PipelineModel.load(os.path.join(path, "pipeline"))
        return cls(meta["kind"], model, meta["fallback"], meta.get("offset", 0.0))


class FactorizationMachine:
    """MLlib FMRegressor over one-hot codes of the twelve context fields."""

    def __init__(self, factors: int = 16, max_iter: int = 30, step: float = 0.01,
                 reg: float = 0.1, seed: int = 0):
        self.factors, self.max_iter, self.step, self.reg, self.seed = (
            factors, max_iter, step, reg, seed)

    def fit(self, train: DataFrame) -> FittedPipeline:
        cols = [f"c_{f}" for f in CONTEXT_FIELDS]
        stages = [
            OneHotEncoder(inputCols=cols, outputCols=[f"oh_{f}" for f in CONTEXT_FIELDS],
                          handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=[f"oh_{f}" for f in CONTEXT_FIELDS],
                            outputCol="_x"),
            FMRegressor(featuresCol="_x", labelCol="_y", predictionCol="_pred",
                        factorSize=self.factors, maxIter=self.max_iter, stepSize=self.step,
                        regParam=self.reg, seed=self.seed, solver="adamW", miniBatchFraction=1.0),
        ]
        mean = float(train.agg(F.avg("rating")).first()[0])
        # The target is centred on the training mean so the intercept starts near its optimum.
        data = with_codes(train, CONTEXT_FIELDS).withColumn(
            "_y", F.col("rating").cast("double") - F.lit(mean))
        model = Pipeline(stages=stages).fit(data)
        return FittedPipeline("fm", model, mean, offset=mean)


class TargetEncoding:
    """Smoothed target means of categorical fields without a row's own label.

    Training rows are encoded from the other inner folds only; other rows
    from all training rows.  Encoding = (sum + m * prior) / (count + m).
    The statistics are one grouped aggregate over (field, value, fold).
    """

    def __init__(self, fields: list[str], folds: int = 5, smoothing: float = 10.0,
                 seed: int = 0):
        self.fields, self.folds, self.m, self.seed = fields, folds, smoothing, seed
        self.prior = None
        self.totals = None

    def _long(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        return df.select("row_id", *keep, F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), code(f).alias("value")) for f in self.fields]))
            .alias("s")).select("row_id", *keep, "s.field", "s.value")

    def fit_transform(self, train: DataFrame) -> DataFrame:
        fold = F.pmod(F.xxhash64(F.lit(self.seed + 7919), F.col("row_id")), F.lit(self.folds))
        labelled = train.select("row_id", F.col("rating").cast("double").alias("y"),
                                fold.alias("_fold"), "codes")
        self.prior = float(labelled.agg(F.avg("y")).first()[0])
        long = self._long(labelled, ("y", "_fold"))
        per_fold = long.groupBy("field", "value", "_fold").agg(
            F.sum("y").alias("s"), F.count(F.lit(1)).alias("n")).checkpoint()
        self.totals = per_fold.groupBy("field", "value").agg(
            F.sum("s").alias("s_all"), F.sum("n").alias("n_all")).checkpoint()
        # The prior of each fold also comes from the other folds only (k rows).
        fold_sums = labelled.groupBy("_fold").agg(F.sum("y").alias("_fs"),
                                                  F.count(F.lit(1)).alias("_fn"))
        total = labelled.agg(F.struct(F.sum("y").alias("s"), F.count(F.lit(1)).alias("n"))).scalar()
        fold_prior = fold_sums.select(
            "_fold", ((total["s"] - F.col("_fs")) / (total["n"] - F.col("_fn"))).alias("_prior"))
        stats = (per_fold.join(self.totals, ["field", "value"])
                 .join(F.broadcast(fold_prior), "_fold"))
        enc = stats.select("field", "value", "_fold",
                           ((F.col("s_all") - F.col("s") + self.m * F.col("_prior"))
                            / (F.col("n_all") - F.col("n") + self.m)).alias("enc"))
        return self._finish(train, long.join(enc, ["field", "value", "_fold"], "left"))

    def apply(self, df: DataFrame) -> DataFrame:
        enc = self.totals.select("field", "value", ((F.col("s_all") + self.m * self.prior)
                                                    / (F.col("n_all") + self.m)).alias("enc"))
        return self._finish(df, self._long(df).join(enc, ["field", "value"], "left"))

    def _finish(self, df: DataFrame, long: DataFrame) -> DataFrame:
        # Dealt by row first, so that the narrow rows are shuffled and not one wide row for each of them.
        encoded = long.select("row_id", "field", "enc").repartition("row_id").groupBy("row_id").agg(
            *[F.first(F.when(F.col("field") == f, F.col("enc")), ignorenulls=True).alias(f) for f in self.fields])
        cols = [F.coalesce(F.col(f), F.lit(self.prior)).alias(f"te_{f}") for f in self.fields]
        return df.join(encoded.select("row_id", *cols), "row_id", "left")

    def save(self, path: str) -> None:
        self.totals.write.mode("errorifexists").parquet(os.path.join(path, "totals"))
        self.totals.sparkSession.createDataFrame(
            [(json.dumps({"fields": self.fields, "folds": self.folds, "m": self.m,
                          "seed": self.seed, "prior": self.prior}),)], "meta string"
        ).write.mode("errorifexists").json(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark, path: str) -> "TargetEncoding":
        meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
        enc = cls(meta["fields"], meta["folds"], meta["m"], meta["seed"])
        enc.prior = meta["prior"]
        enc.totals = spark.read.parquet(os.path.join(path, "totals"))
        return enc


class FittedBoosting(FittedModel):
    """Boosted trees with the encoding of their inputs."""

    def __init__(self, kind: str, model: Boosted, encoder: TargetEncoding | None = None,
                 vectors: dict[str, int] | None = None):
        self.kind, self.model, self.encoder, self.vectors = kind, model, encoder, vectors or {}

    def predict(self, df: DataFrame) -> DataFrame:
        encoded = self.encoder.apply(df) if self.encoder else df
        features = target_encoded_features(self.encoder.fields, self.vectors) if self.encoder else ordinal_features()
        return encoded.select(*df.columns, self.model.predict(features).alias("predict"))

    def save(self, path: str) -> None:
        if self.encoder:
            self.encoder.save(os.path.join(path, "encoder"))
        meta = {"kind": self.kind, "model": self.model.to_json(), "vectors": self.vectors}
        SparkSession.getActiveSession().createDataFrame(
            [(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark, path: str, meta: dict) -> "FittedBoosting":
        encoder = (TargetEncoding.load(spark, os.path.join(path, "encoder"))
                   if meta["kind"] == "gbt_categorical" else None)
        return cls(meta["kind"], Boosted.from_json(meta["model"]), encoder, meta["vectors"])


def target_encoded_features(fields: list[str], vectors: dict[str, int]) -> Column:
    """Encoded categories, numeric columns and vectors; a missing number counts as -1, a missing vector as zeros."""
    plain = F.array(*[F.col(f"te_{f}") for f in fields],
                    *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC_COLS])
    return F.concat(plain, *[F.coalesce(F.col(name).cast("array<double>"), F.array_repeat(F.lit(0.0), width))
                             for name, width in vectors.items()])


def ordinal_features() -> Column:
    return F.array(*[code(f).cast("double") for f in CONTEXT_FIELDS])


def inner_holdout(train: DataFrame, seed: int) -> DataFrame:
    """Training rows with ``held_out``: the tenth that decides when boosting stops."""
    split = holdout_split(train, 0.1, seed).select("row_id", (F.col("split") == "valid").alias("held_out"))
    return train.join(split, "row_id")


class GBTCategorical:
    """Boosted trees over target-encoded categories, numeric columns and, if named, vector columns."""

    def __init__(self, iterations: int = 5500, depth: int = 6, learning_rate: float = 0.05, bins: int = 133,
                 seed: int = 0, smoothing: float = 10.0, patience: int = 100,
                 fields: list[str] = BOOSTED_CATEGORICAL, vectors: dict[str, int] | None = None):
        self.fields, self.vectors = fields, vectors or {}
        self.trial = {"iterations": iterations, "depth": depth, "learning_rate": learning_rate, "bins": bins}
        self.seed, self.smoothing, self.patience = seed, smoothing, patience

    def feature_names(self) -> list[str]:
        return self.fields + NUMERIC_COLS + [f"{v}_{i}" for v, width in self.vectors.items() for i in range(width)]

    def encode(self, train: DataFrame, valid: DataFrame) -> tuple[TargetEncoding, DataFrame]:
        """Rows for boosting: training rows encoded without their own labels, validation rows by all of them."""
        encoder = TargetEncoding(self.fields, smoothing=self.smoothing, seed=self.seed)
        features = target_encoded_features(self.fields, self.vectors)
        parts = [rows.select("row_id", features.alias("features"), F.col("rating").alias("label"),
                             F.lit(held).alias("held_out"))
                 for rows, held in ((encoder.fit_transform(train), False), (encoder.apply(valid), True))]
        return encoder, parts[0].unionByName(parts[1]).checkpoint()

    def boost(self, train: DataFrame, valid: DataFrame, trials: list[dict] | None = None):
        """The encoder and one model per trial, stopped by ``valid``."""
        encoder, rows = self.encode(train, valid)
        return encoder, boost(rows, trials or [self.trial], self.patience)

    def fit(self, train: DataFrame) -> FittedBoosting:
        rows = inner_holdout(train, self.seed + 1).checkpoint()
        encoder, (model,) = self.boost(rows.where("NOT held_out").drop("held_out"),
                                       rows.where("held_out").drop("held_out"))
        return FittedBoosting("gbt_categorical", model.best(), encoder, self.vectors)


class GBTOrdinal:
    """Boosted trees on field codes read as numbers."""

    def __init__(self, iterations: int = 5500, depth: int = 8, learning_rate: float = 0.05, row_share: float = 0.8,
                 feature_share: float = 0.8, bins: int = 255, seed: int = 0, patience: int = 100):
        self.trial = {"iterations": iterations, "depth": depth, "learning_rate": learning_rate, "bins": bins,
                      "row_share": row_share, "feature_share": feature_share, "seed": seed}
        self.seed, self.patience = seed, patience

    def fit(self, train: DataFrame) -> FittedBoosting:
        rows = inner_holdout(train, self.seed + 1).select(
            "row_id", ordinal_features().alias("features"), F.col("rating").alias("label"), "held_out").checkpoint()
        model, = boost(rows, [self.trial], self.patience)
        return FittedBoosting("gbt_ordinal", model.best())


ESTIMATORS = {
    "mf": BiasedMF,
    "fm": FactorizationMachine,
    "gbt_categorical": GBTCategorical,
    "gbt_ordinal": GBTOrdinal,
}


def make_estimator(name: str, **params):
    return ESTIMATORS[name](**params)


def load_model(spark, path: str) -> FittedModel:
    meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    if meta["kind"] == "mf":
        return FittedMF.load(spark, path, meta)
    if meta["kind"].startswith("gbt"):
        return FittedBoosting.load(spark, path, meta)
    return FittedPipeline.load(spark, path, meta)
