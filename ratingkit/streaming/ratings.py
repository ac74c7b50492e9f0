"""Structured Streaming ingest of the rating feed into the clean ratings table.

Lines arrive as Parquet files in an input folder.  Two streaming queries
read them: one keeps the valid lines, the other the invalid ones with their
reason.  Each drops every line whose row_id it has already seen
(``dropDuplicates`` keeps the seen ids in the state store, so a copy arriving
many batches later adds nothing; copies are exact, so both queries agree on
what a row_id holds).  Each writes through Spark's file sink, whose commit
log records the files of every finished micro-batch: a batch replayed after a
stop or a crash is re-run from the checkpoint's offsets and state, and only
the committed files are ever read back.  The final tables have no row lost
and none doubled across restarts, and nothing is ever rewritten or removed.

For very large feeds configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) before the first start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.ingest import rating_reason
from ..sources.tables import RATINGS


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="10 seconds"))
    return writer.start()


def start_ingest(spark: SparkSession, input_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start (or resume from ``checkpoint_dir``) the clean and quarantine streams."""
    reader = spark.readStream.schema(RATINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = (reader.parquet(input_dir).dropDuplicates(["row_id"])
             .withColumn("reason", rating_reason()))
    clean = lines.where(F.col("reason").isNull()).select("row_id", "user_id", "isbn", "rating")
    bad = lines.where(F.col("reason").isNotNull()).select("row_id", "reason")
    return [
        _sink(clean, os.path.join(out_dir, "ratings"), os.path.join(checkpoint_dir, "ratings"),
              available_now),
        _sink(bad, os.path.join(out_dir, "quarantine"),
              os.path.join(checkpoint_dir, "quarantine"), available_now),
    ]


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed clean ratings (the file sink's log decides which files count)."""
    return spark.read.schema(RATINGS).parquet(os.path.join(out_dir, "ratings"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("row_id bigint, reason string").parquet(
        os.path.join(out_dir, "quarantine"))


def ingest_stream(spark: SparkSession, input_dir: str, out_dir: str,
                  checkpoint_dir: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Run the streams over everything available and return the clean table."""
    checkpoint_dir = checkpoint_dir or os.path.join(out_dir, "_checkpoint")
    for query in start_ingest(spark, input_dir, out_dir, checkpoint_dir, files_per_batch):
        query.awaitTermination()
    return read_clean(spark, out_dir)
