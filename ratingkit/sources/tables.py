"""Declared schemas of the project's tables and readers that apply them.

Every table is read with its schema declared up front, never inferred, so
that ISBNs keep their leading zeros and a schema drift fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

READERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.DoubleType()),
])

BOOK_CATALOG = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("book_title", T.StringType()),
    T.StructField("book_author", T.StringType()),
    T.StructField("year_of_publication", T.DoubleType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("img_url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("img_path", T.StringType()),
])

COVER_IMAGES = T.StructType([
    T.StructField("img_path", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

RATINGS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

OOF_PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("predict", T.DoubleType()),
])

TEST_PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("predict", T.DoubleType()),
])

READER_FACTORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

BOOK_FACTORS = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

FACTOR_HEADS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("global_bias", T.DoubleType()),
    T.StructField("use_bias", T.BooleanType()),
    T.StructField("head", T.ArrayType(T.FloatType())),
])

FEED_DELIVERIES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("delivery", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

FIELD_EMBEDDINGS = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

COVER_VECTORS = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

AUTOENCODER_BOOKS = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("encoder", T.ArrayType(T.FloatType())),
    T.StructField("decoder", T.ArrayType(T.FloatType())),
])

NETWORK_LAYERS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "readers": READERS,
    "book_catalog": BOOK_CATALOG,
    "cover_images": COVER_IMAGES,
    "book_ratings": RATINGS,
    "rating_requests": RATINGS,
    "oof_predictions": OOF_PREDICTIONS,
    "test_predictions": TEST_PREDICTIONS,
    "reader_factors": READER_FACTORS,
    "book_factors": BOOK_FACTORS,
    "factor_heads": FACTOR_HEADS,
    "feed_deliveries": FEED_DELIVERIES,
    "field_embeddings": FIELD_EMBEDDINGS,
    "cover_vectors": COVER_VECTORS,
    "autoencoder_books": AUTOENCODER_BOOKS,
    "network_layers": NETWORK_LAYERS,
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if the stored file lacks a declared column or stores another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{path}: missing column {field.name}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, data_dir: str, name: str,
               validate: bool = False) -> DataFrame:
    """Read one of the project's tables with its declared schema.

    Jobs cut lineage with checkpoints, so the session's checkpoint folder is
    resolved here, before any job starts.
    """
    checkpoint_root(spark)
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if validate:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def distinct_books(catalog: DataFrame) -> DataFrame:
    """One row per isbn; repeated catalog rows are exact copies."""
    return catalog.dropDuplicates(["isbn"])


def valid_rating(col="rating"):
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.between(1, 10)


def training_ratings(feed: DataFrame) -> DataFrame:
    """Distinct row_ids of the feed whose rating lies in 1..10.

    Repeated lines share a row_id and are exact copies, so keeping one line
    per row_id loses nothing.  The filter runs before the de-duplication so it
    reaches the scan.
    """
    return feed.where(valid_rating()).dropDuplicates(["row_id"])


def load(spark: SparkSession, data_dir: str, *names: str):
    """Read several tables at once; returns a tuple in the given order."""
    return tuple(read_table(spark, data_dir, n) for n in names)
