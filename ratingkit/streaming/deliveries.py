"""Ingesting a rating feed whose lines are delivered again in later files.

A later copy of a line may differ from the first. The state of a line is only
whether a valid copy has been written; within a batch the copy of the lowest
delivery is taken, so batches of any size give the same table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.ingest import rating_reason
from ..sources.tables import FEED_DELIVERIES

COLUMNS = "row_id bigint, delivery int, user_id bigint, isbn string, rating int"
REJECTED = "row_id bigint, delivery int, reason string"


def _lowest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The copy of the lowest delivery of each line; all copies of a line lie in one partition."""
    parts = list(batches)
    if parts:
        rows = pa.Table.from_batches(parts).sort_by("delivery")
        first = rows.select(["row_id"]).append_column("at", pa.array(range(len(rows)), pa.int64())).group_by(
            "row_id").aggregate([("at", "min")])
        yield from rows.take(first["at_min"]).to_batches()


def ingest_deliveries(spark: SparkSession, input_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Read every delivery not yet ingested, in the order of arrival, and return the table of lines.

    A copy is valid if its rating lies in 1..10; others go to ``out_dir/quarantine``
    with their reason. Each line keeps its valid copy of the lowest delivery. Progress
    is kept in ``out_dir``; a run after a stop goes on where the last one ended.
    """
    copies = (spark.readStream.schema(FEED_DELIVERIES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(input_dir).withColumn("reason", rating_reason()))
    lines = copies.where("reason IS NULL").drop("reason").repartition("row_id").mapInArrow(
        _lowest_copies, COLUMNS).dropDuplicates(["row_id"])
    rejected = copies.where("reason IS NOT NULL").select("row_id", "delivery", "reason")
    for name, rows in (("lines", lines), ("quarantine", rejected)):
        (rows.writeStream.format("parquet").outputMode("append").option("path", os.path.join(out_dir, name))
         .option("checkpointLocation", os.path.join(out_dir, "_progress", name)).trigger(availableNow=True).start()
         .awaitTermination())
    return spark.read.schema(COLUMNS).parquet(os.path.join(out_dir, "lines"))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECTED).parquet(os.path.join(out_dir, "quarantine"))
