"""Batch ingestion of the feeds: declared schemas, de-duplication, quarantine, tables."""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

NULL_RATING = "null_rating"
OUT_OF_RANGE = "rating_out_of_range"


def rating_reason(col: str = "rating"):
    """Why a feed line is invalid, or null when it is valid."""
    r = F.col(col)
    return (F.when(r.isNull(), F.lit(NULL_RATING))
            .when((r < 1) | (r > 10), F.lit(OUT_OF_RANGE)))


def split_feed(lines: DataFrame):
    """(clean, quarantine) of already de-duplicated feed lines."""
    tagged = lines.withColumn("reason", rating_reason())
    clean = tagged.where("reason IS NULL").select("row_id", "user_id", "isbn", "rating")
    quarantine = tagged.where("reason IS NOT NULL").select("row_id", "reason")
    return clean, quarantine


def ingest_feed(feed: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Keep one line per row_id, quarantine invalid lines, write both tables.

    Returns the clean table (read back) and the counts of lines read,
    repeated, quarantined and kept.  The de-duplicated lines are persisted
    while both tables are written, so the feed is shuffled once; the clean
    and quarantined tables hold one line per row_id between them, so the
    repeated count needs no distinct count of its own.
    """
    spark = feed.sparkSession
    lines = feed.dropDuplicates(["row_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, quarantine = split_feed(lines)
        clean.write.mode("errorifexists").parquet(os.path.join(out_dir, "ratings"))
        quarantine.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    finally:
        lines.unpersist()
    read = feed.count()
    kept = spark.read.parquet(os.path.join(out_dir, "ratings")).count()
    quarantined = spark.read.parquet(os.path.join(out_dir, "quarantine")).count()
    counts = {"read": read, "repeated": read - kept - quarantined,
              "quarantined": quarantined, "kept": kept}
    spark.createDataFrame([counts]).write.mode("errorifexists").json(os.path.join(out_dir, "report"))
    log.warning("rating feed: %s", counts)
    return spark.read.parquet(os.path.join(out_dir, "ratings")), counts


def ingest_catalog(catalog: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """One row per isbn (repeated rows are copies); returns the table and the repeats.

    The repeats are the rows read minus the rows written, so no distinct
    count of the catalog is needed.
    """
    spark = catalog.sparkSession
    books = catalog.dropDuplicates(["isbn"])
    books.write.mode("errorifexists").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    repeated = catalog.count() - written.count()
    log.warning("catalog: %d repeated rows collapsed", repeated)
    return spark.read.parquet(out_dir), repeated


class DuplicateKey(ValueError):
    """A key that must be unique occurs more than once."""


def ingest_readers(readers: DataFrame, out_dir: str) -> DataFrame:
    """Write readers unchanged after checking that user_id is unique."""
    spark = readers.sparkSession
    dup = readers.groupBy("user_id").count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKey(f"user_id {dup[0]['user_id']} occurs {dup[0]['count']} times")
    readers.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
