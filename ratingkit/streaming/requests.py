"""Scoring rating requests as they arrive, with a model that was saved earlier."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..functions.numeric import clip
from ..operators.models import BiasedMF, load_model
from ..plans.training import id_vocabulary, with_id_codes
from ..sources.tables import RATINGS

SCORED = "row_id bigint, user_id bigint, isbn string, rating double"


def save_request_model(ratings: DataFrame, path: str, **params) -> None:
    """Fit matrix factorization on training ratings and save it with the codes of its readers and books."""
    vocab = id_vocabulary(ratings).checkpoint()
    BiasedMF(**params).fit(with_id_codes(ratings, vocab)).save(path)
    vocab.write.mode("errorifexists").parquet(os.path.join(path, "vocabulary"))


def score_requests(requests: DataFrame, model_dir: str) -> DataFrame:
    """Requests, streamed or not, with their predicted ``rating`` from 1 to 10.

    A request is scored by itself. Readers and books that the model does not know
    count as average ones.
    """
    spark = requests.sparkSession
    vocab = spark.read.parquet(os.path.join(model_dir, "vocabulary"))
    rows = with_id_codes(requests.select("row_id", "user_id", "isbn"), vocab)
    return load_model(spark, model_dir).predict(rows).select(
        "row_id", "user_id", "isbn", clip("predict", 1.0, 10.0).alias("rating"))


def score_stream(spark: SparkSession, input_dir: str, model_dir: str, out_dir: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Score every request file not yet scored, and return all that have been.

    Progress is kept in ``out_dir``; a run after a stop goes on where the last one ended.
    """
    requests = spark.readStream.schema(RATINGS).option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
    scored = os.path.join(out_dir, "scored")
    (score_requests(requests, model_dir).writeStream.format("parquet").outputMode("append").option("path", scored)
     .option("checkpointLocation", os.path.join(out_dir, "_progress")).trigger(availableNow=True).start()
     .awaitTermination())
    return spark.read.schema(SCORED).parquet(scored)
