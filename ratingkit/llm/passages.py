"""What the passage de-duplications share: which pieces of text occurred before.

Both cut every document into numbered pieces with a digest each, find the
pieces whose digest occurred earlier in the corpus, and bring their numbers back
to the documents, where the text is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import write_parquet
from .bloom import mark_possible


def place() -> Column:
    """Rank of an occurrence: by document id (null ids last), then by place in the text."""
    return F.struct(F.col("key.id").isNull().alias("no_id"), "key", "number")


def occurs_again(size: int) -> Column:
    """Whether a piece that reaches over ``size`` numbers stands clear of its ``first`` occurrence."""
    return ~(F.col("key").eqNullSafe(F.col("first.key")) & (F.col("number") < F.col("first.number") + size))


def repeated_digests(pieces: DataFrame) -> DataFrame:
    """``repeated`` and ``first`` (its earliest place) for every digest found at several places."""
    places = pieces.groupBy(F.col("digest").alias("repeated")).agg(
        F.min(place()).alias("first"), F.max(place()).alias("last"))
    return write_parquet(places.where("first != last").drop("last"), None, "repeated_digests")


def with_marks(docs: DataFrame, key: Column, marked: DataFrame) -> DataFrame:
    """``docs`` with ``marks``: the sorted numbers of their marked pieces, or null.

    Documents without marks pass a Bloom filter by and are not shuffled.
    """
    marks = marked.groupBy(F.col("key").alias("marked_key")).agg(
        F.sort_array(F.collect_set("number")).alias("marks"))
    marks = write_parquet(marks, None, "marked_pieces")
    routed = mark_possible(docs, key, marks)
    joined = routed.where("possible").drop("possible").join(marks, key == F.col("marked_key"), "left")
    return joined.drop("marked_key").unionByName(
        routed.where("NOT possible").drop("possible").withColumn("marks", F.lit(None).cast("array<int>")))
