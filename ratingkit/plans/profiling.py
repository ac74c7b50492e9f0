"""Profiling jobs over readers, the catalog and the rating feed.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..operators import profile as P
from ..sources.tables import read_table
from . import common as C


def table_overview(spark: SparkSession, data_dir: str,
                   tables=("book_ratings", "readers", "book_catalog")) -> DataFrame:
    out = None
    for name in tables:
        one = P.table_overview(read_table(spark, data_dir, name), name)
        out = one if out is None else out.unionByName(one)
    return out


def missing_profile(spark: SparkSession, data_dir: str, table: str = "book_catalog") -> DataFrame:
    return P.missing_profile(read_table(spark, data_dir, table))


def co_missing(spark: SparkSession, data_dir: str,
               cols=("summary", "language", "category")) -> DataFrame:
    return P.co_missing(C.books(spark, data_dir), cols)


def missing_mask_sample(spark: SparkSession, data_dir: str, n: int = 1000,
                        seed: int = 42) -> DataFrame:
    return P.missing_mask_sample(C.books(spark, data_dir), n, seed)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric([
        ("book_ratings", "rating", C.train(spark, data_dir)),
        ("readers", "age", C.readers(spark, data_dir)),
        ("book_catalog", "year_of_publication", C.books(spark, data_dir)),
    ])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts([("book_catalog", C.catalog(spark, data_dir)),
                              ("readers", C.readers(spark, data_dir))])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_keys(C.catalog(spark, data_dir), C.feed(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = C.feed(spark, data_dir).dropDuplicates(["row_id"])
    return P.value_distribution([
        ("rating", lines, F.col("rating")),
        ("language", C.books(spark, data_dir), F.col("language")),
        ("age_group", C.readers(spark, data_dir), N.cut_bins("age")),
    ])


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return P.histogram([
        ("age", C.readers(spark, data_dir), "age"),
        ("year_of_publication", C.books(spark, data_dir), "year_of_publication"),
        ("rating", C.train(spark, data_dir), "rating"),
    ], bins)


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    return P.iqr_outliers(C.readers(spark, data_dir), "age", k)


def entity_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.entity_rating_stats(C.train_table(spark, data_dir))


def group_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.group_size_stats(C.train_table(spark, data_dir), C.books(spark, data_dir))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.matrix_sparsity(C.train(spark, data_dir))


def cold_start_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cold_start_share(C.train_table(spark, data_dir))


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rating_bands(C.train(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.user_history(C.readers(spark, data_dir), C.train(spark, data_dir))


def country_age_stats(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return P.country_age_stats(C.readers(spark, data_dir), k)


def yearly_trend(spark: SparkSession, data_dir: str, lo: float = 1950,
                 hi: float = 2025) -> DataFrame:
    return P.yearly_trend(C.books(spark, data_dir), lo, hi)


def top_publisher_trend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return P.top_publisher_trend(C.books(spark, data_dir), k)


def category_frequency(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    return P.category_frequency(C.books(spark, data_dir), k)


def category_mean_year(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return P.category_mean_year(C.books(spark, data_dir), k)


def rating_pivot(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return P.rating_pivot(C.train_table(spark, data_dir), n)


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ratings_summary(C.train_table(spark, data_dir))


def users_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.users_summary(C.readers(spark, data_dir))


def books_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.books_summary(C.books(spark, data_dir),
                           read_table(spark, data_dir, "cover_images"))


def top_k_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tr = C.train_table(spark, data_dir)
    bk = C.books(spark, data_dir)
    return P.top_k_values([
        ("user_id", tr, F.col("user_id")),
        ("isbn", tr, F.col("isbn")),
        ("year_of_publication", bk, F.col("year_of_publication")),
        ("publisher", bk, F.col("publisher")),
        ("book_author", bk, F.col("book_author")),
        ("location", C.readers(spark, data_dir), F.col("location")),
    ], k)


def top_k_per_user(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return P.top_k_per_user(C.train_table(spark, data_dir), C.books(spark, data_dir), k)


def ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ecdf([("rating", C.train(spark, data_dir), "rating"),
                   ("age", C.readers(spark, data_dir), "age")])


def cumulative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cumulative_coverage(C.train_table(spark, data_dir))


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.age_groups(C.readers(spark, data_dir))
