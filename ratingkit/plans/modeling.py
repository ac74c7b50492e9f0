"""Jobs that turn cleaned tables into model inputs: joins, vocabularies, codes, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as K
from ..operators import encode as E
from ..operators import split as S
from . import common as C

# Output order of the twelve coded fields.
ENCODED_ORDER = ["user_id", "isbn", "age_range", "publication_range", "location_country",
                 "location_state", "location_city", "book_title", "book_author", "publisher",
                 "language", "category"]


def context_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and request rows with reader and book features attached."""
    rows = E.union_splits(C.train(spark, data_dir), C.requests(spark, data_dir))
    users = K.prepare_users(C.readers(spark, data_dir))
    books = K.prepare_books(C.catalog(spark, data_dir))
    return E.context_join(rows, users, books)


def context_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_rows(spark, data_dir)


USER_FIELDS = ["location_country", "location_state", "location_city", "age_range"]
BOOK_FIELDS = ["publication_range", "book_title", "book_author", "publisher", "language",
               "category"]


def _dimensions(spark: SparkSession, data_dir: str):
    facts = E.union_splits(C.train(spark, data_dir), C.requests(spark, data_dir))
    users = K.prepare_users(C.readers(spark, data_dir))
    books = K.prepare_books(C.catalog(spark, data_dir))
    return facts, users, books


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the twelve context fields over training and request rows."""
    facts, users, books = _dimensions(spark, data_dir)
    us, bs = E.dimension_rows(facts, users, books, USER_FIELDS, BOOK_FIELDS)
    return E.dimension_vocab(us, bs, USER_FIELDS, BOOK_FIELDS)


def build_vocab(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vocabulary table, written and read back."""
    return C.write_parquet(vocabulary(spark, data_dir), out_dir, "vocabulary")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, users, books = _dimensions(spark, data_dir)
    coded, _ = E.encode_by_dimension(facts, users, books, USER_FIELDS, BOOK_FIELDS,
                                     keep=["row_id", "split", "rating"])
    return coded.select("row_id", "split", "rating", *ENCODED_ORDER)


def field_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.field_offsets(vocabulary(spark, data_dir))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the requests differ from the training ratings in each of the twelve fields."""
    return E.split_drift(*_dimensions(spark, data_dir), USER_FIELDS, BOOK_FIELDS)


def train_item_codes(train: DataFrame, vocab: DataFrame) -> DataFrame:
    """(user_idx, item_idx, rating) of training rows.

    Ratings take little room in their files, so the optimizer would collect them on the driver to broadcast them.
    """
    users = vocab.where(F.col("field") == "user_id").select(
        F.col("label").alias("_u"), F.col("idx").alias("user_idx"))
    items = vocab.where(F.col("field") == "isbn").select(
        F.col("label").alias("isbn"), F.col("idx").alias("item_idx"))
    return (train.withColumn("_u", F.col("user_id").cast("string"))
            .join(users.hint("merge"), "_u").join(items.hint("merge"), "isbn")
            .select("user_idx", "item_idx", "rating"))


def sparse_user_vectors(spark: SparkSession, data_dir: str, mask: bool = False,
                        l2: bool = False) -> DataFrame:
    vocab = vocabulary(spark, data_dir).checkpoint()
    codes = train_item_codes(C.train(spark, data_dir), vocab)
    return E.sparse_user_vectors(codes, vocab, mask=mask, l2=l2)


def holdout_split(spark: SparkSession, data_dir: str, ratio: float = 0.1,
                  seed: int = 0) -> DataFrame:
    return S.holdout_split(C.train(spark, data_dir), ratio, seed)


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    return S.kfold_assign(C.train(spark, data_dir), k, seed)


def sample_users(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                 seed: int = 0) -> DataFrame:
    return S.sample_users(C.train(spark, data_dir), fraction, seed)
