"""Shared pieces of the jobs: table loading and table writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.tables import distinct_books, read_table, training_ratings


def readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readers")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_catalog")


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog books."""
    return distinct_books(catalog(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_ratings")


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings: distinct row_ids with a rating in 1..10."""
    return training_ratings(feed(spark, data_dir))


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training ratings, de-duplicated once and written as a Parquet table.

    For jobs that aggregate the ratings along several keys: each aggregate
    prunes different columns, so Spark cannot share one de-duplication among
    them; reading the written table instead costs a columnar scan per
    aggregate rather than a shuffle of the whole feed.
    """
    return write_parquet(train(spark, data_dir), None, "training_ratings")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_requests")


def write_parquet(df: DataFrame, path: str | None, job: str,
                  partition_by: list[str] | None = None, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` (a fresh run folder unless a path is given) and read it back.

    Readers take up to 4096 rows of a row group at once. Where rows are so large that
    these would fill the memory, ``group_rows`` limits the rows of a group.
    """
    spark = df.sparkSession
    path = path or run_folder(spark, job)
    writer = df.write.mode("errorifexists")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
