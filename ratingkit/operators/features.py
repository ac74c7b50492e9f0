"""Derived book features: normalized names, canonical editions, ages, counts.

Together with the text clusters these make up the processed books table the
feature loaders read.  Every count is a grouped aggregate joined back on its
key, never a window over a possibly huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions import text as X
from ..sources.tables import distinct_books

CATALOG_COLS = ["isbn", "book_title", "book_author", "year_of_publication", "publisher",
                "img_url", "language", "category", "summary", "img_path"]


def canonical_books(catalog: DataFrame) -> DataFrame:
    """title_norm, author_norm and the smallest isbn sharing both."""
    books = distinct_books(catalog).select(
        "isbn", X.normalize_name("book_title").alias("title_norm"),
        X.normalize_name("book_author").alias("author_norm"))
    keyed = books.where(F.col("title_norm").isNotNull() & F.col("author_norm").isNotNull())
    canon = keyed.groupBy("title_norm", "author_norm").agg(F.min("isbn").alias("_canon"))
    return (books.join(canon, ["title_norm", "author_norm"], "left")
            .select("isbn", "title_norm", "author_norm",
                    F.coalesce(F.col("_canon"), F.col("isbn")).alias("canonical_id")))


def book_age(catalog: DataFrame, lo: float = 1950, hi: float = 2025,
             as_of: float = 2025) -> DataFrame:
    clipped = N.clip("year_of_publication", lo, hi)
    return distinct_books(catalog).select(
        "isbn", clipped.alias("year_of_publication_clipped"),
        (F.lit(float(as_of)) - clipped).alias("age_of_book"))


def _count_by(books: DataFrame, key: str, out: str) -> DataFrame:
    return (books.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(out)))


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Books sharing the publisher, the author and the normalized title."""
    books = distinct_books(catalog).select(
        "isbn", "publisher", "book_author",
        X.normalize_name("book_title").alias("title_norm"))
    out = books
    for key, name in [("publisher", "publisher_book_count"),
                      ("book_author", "author_book_count"),
                      ("title_norm", "title_count")]:
        out = out.join(_count_by(books, key, name), key, "left")
    return out.select(
        "isbn",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
          for n in ["publisher_book_count", "author_book_count", "title_count"]])


def book_review_counts(train: DataFrame) -> DataFrame:
    """Training ratings per isbn (map-side partial counts absorb a hot book)."""
    return train.groupBy("isbn").agg(F.count(F.lit(1)).alias("review_count"))


def review_count_join(books: DataFrame, train: DataFrame) -> DataFrame:
    """Each book's number of training ratings; an unrated book gets null, not 0."""
    return books.join(book_review_counts(train), "isbn", "left")


def review_counts(catalog: DataFrame, train: DataFrame) -> DataFrame:
    """Training ratings of all books sharing the publisher and the author."""
    books = distinct_books(catalog).select("isbn", "publisher", "book_author")
    per_book = books.join(book_review_counts(train), "isbn", "left")
    out = books
    for key, name in [("publisher", "publisher_review_count"),
                      ("book_author", "author_review_count")]:
        sums = (per_book.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.sum("review_count").alias(name)))
        out = out.join(sums, key, "left")
    return out.select(
        "isbn",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
          for n in ["publisher_review_count", "author_review_count"]])


def missing_flag(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or f"{col}_missing_flag", F.col(col).isNull().cast("int"))


def derived_book_columns(books: DataFrame, train: DataFrame,
                         carry: dict | None = None) -> DataFrame:
    """Every derived column of the processed books table, from distinct books.

    One grouped aggregate per key (publisher, author, normalized title,
    title-and-author edition) computes all of that key's statistics at once,
    each joined back on its key; the per-book review counts are aggregated
    once and shared by the publisher and author sums.  ``carry`` maps output
    names to further expressions over ``books`` that ride along, so callers
    that need them do not join the books to this result again; the names
    ``publisher`` and ``book_author`` pass the raw columns through.
    """
    carry = carry or {}
    raw = {"publisher", "book_author"}
    b = books.select(
        "isbn", "publisher", "book_author",
        X.normalize_name("book_title").alias("title_norm"),
        X.normalize_name("book_author").alias("author_norm"),
        N.clip("year_of_publication", 1950, 2025).alias("year_of_publication_clipped"),
        F.col("category").isNull().cast("int").alias("category_missing_flag"),
        *[e.alias(n) for n, e in carry.items() if n not in raw])
    b = b.join(book_review_counts(train), "isbn", "left").withColumn(
        "review_count", F.coalesce("review_count", F.lit(0)))
    per_publisher = (b.where(F.col("publisher").isNotNull()).groupBy("publisher")
                     .agg(F.count(F.lit(1)).alias("publisher_book_count"),
                          F.sum("review_count").alias("publisher_review_count")))
    per_author = (b.where(F.col("book_author").isNotNull()).groupBy("book_author")
                  .agg(F.count(F.lit(1)).alias("author_book_count"),
                       F.sum("review_count").alias("author_review_count")))
    per_title = (b.where(F.col("title_norm").isNotNull()).groupBy("title_norm")
                 .agg(F.count(F.lit(1)).alias("title_count")))
    per_edition = (b.where(F.col("title_norm").isNotNull() & F.col("author_norm").isNotNull())
                   .groupBy("title_norm", "author_norm").agg(F.min("isbn").alias("_canon")))
    out = (b.join(per_publisher, "publisher", "left").join(per_author, "book_author", "left")
           .join(per_title, "title_norm", "left")
           .join(per_edition, ["title_norm", "author_norm"], "left"))
    counts = ["publisher_book_count", "publisher_review_count", "author_book_count",
              "author_review_count", "title_count"]
    return out.select(
        "isbn", "title_norm", "author_norm",
        F.coalesce("_canon", "isbn").alias("canonical_id"), "category_missing_flag",
        "year_of_publication_clipped",
        (F.lit(2025.0) - F.col("year_of_publication_clipped")).alias("age_of_book"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        *carry)


def processed_books(catalog: DataFrame, train: DataFrame,
                    clusters: DataFrame | None = None) -> DataFrame:
    """The processed books table: catalog columns plus every derived column."""
    books = distinct_books(catalog).select(*CATALOG_COLS).checkpoint()
    out = derived_book_columns(books, train,
                               carry={c: F.col(c) for c in CATALOG_COLS if c != "isbn"})
    cols = CATALOG_COLS + [
        "title_norm", "author_norm", "canonical_id", "category_missing_flag",
        "year_of_publication_clipped", "age_of_book", "publisher_book_count",
        "publisher_review_count", "author_book_count", "author_review_count",
        "title_count"]
    if clusters is not None:
        out = out.join(clusters, "isbn", "left")
        cols += ["category_cluster", "summary_cluster", "title_cluster"]
    return out.select(*cols)
