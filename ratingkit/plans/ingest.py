"""Ingestion jobs: feeds and dimensions into clean tables, covers into image facts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources import images as IM
from ..sources import ingest as IN
from ..sources import upsert as UP
from ..sources.files import csv_scan
from ..sources.tables import BOOK_CATALOG, distinct_books, read_table
from . import common as C


def ingest_ratings_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = read_table(spark, data_dir, "book_ratings", validate=True)
    clean, _ = IN.ingest_feed(feed, out_dir or run_folder(spark, "ratings_feed"))
    return clean.select("row_id", "user_id", "isbn", "rating")


def ingest_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    catalog = read_table(spark, data_dir, "book_catalog", validate=True)
    books, _ = IN.ingest_catalog(catalog, out_dir or run_folder(spark, "catalog"))
    return books


def import_catalog_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the book catalog from headed CSV files and write it as a typed table, one row per isbn."""
    return C.write_parquet(distinct_books(csv_scan(spark, csv_dir, BOOK_CATALOG)), out_dir, "imported_catalog")


def ingest_readers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    readers = read_table(spark, data_dir, "readers", validate=True)
    return IN.ingest_readers(readers, out_dir or run_folder(spark, "readers"))


def rating_upsert_merge(spark: SparkSession, data_dir: str,
                        table_dir: str | None = None) -> DataFrame:
    """Merge the whole feed into the current-ratings table (empty unless given)."""
    table_dir = table_dir or run_folder(spark, "current_ratings")
    return UP.merge_into(spark, table_dir, C.feed(spark, data_dir))


def cover_image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.cover_image_ingest(C.books(spark, data_dir),
                                 read_table(spark, data_dir, "cover_images"))


def cover_image_tensors(spark: SparkSession, data_dir: str, size: int = 64,
                        preset: str = "imagenet", out_dir: str | None = None) -> DataFrame:
    """Standardized RGB tensors of every decodable cover, written keyed by isbn."""
    tensors = IM.cover_image_tensors(C.books(spark, data_dir),
                                     read_table(spark, data_dir, "cover_images"), size, preset)
    path = out_dir or os.path.join(run_folder(spark, "cover_tensors"), preset)
    return C.write_parquet(tensors, path, "cover_tensors", group_rows=IM.tensors_held(size))
