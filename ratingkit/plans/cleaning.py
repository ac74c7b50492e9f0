"""Jobs that clean readers and books and derive the processed book columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean as K
from ..operators import features as FE
from . import common as C


def parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.parse_location(C.readers(spark, data_dir))


def split_location_raw(spark: SparkSession, data_dir: str, mode: str = "rest") -> DataFrame:
    return K.split_location_raw(C.readers(spark, data_dir), mode)


def impute_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.impute_location(K.parse_location(C.readers(spark, data_dir)))


def prepare_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned reader features, written as a table and read back."""
    return C.write_parquet(K.prepare_users(C.readers(spark, data_dir)), out_dir,
                           "prepared_users")


def prepare_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned book features, written as a table and read back."""
    return C.write_parquet(K.prepare_books(C.catalog(spark, data_dir)), out_dir,
                           "prepared_books")


def first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.first_category(C.catalog(spark, data_dir))


def parse_category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.parse_category_list(C.catalog(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.clean_summaries(C.catalog(spark, data_dir))


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.text_lengths(C.catalog(spark, data_dir))


def url_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.url_domain_counts(C.catalog(spark, data_dir))


def canonical_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.canonical_books(C.catalog(spark, data_dir))


def book_age(spark: SparkSession, data_dir: str, lo: float = 1950, hi: float = 2025,
             as_of: float = 2025) -> DataFrame:
    return FE.book_age(C.catalog(spark, data_dir), lo, hi, as_of)


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.catalog_counts(C.catalog(spark, data_dir))


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.review_counts(C.catalog(spark, data_dir), C.train(spark, data_dir))
