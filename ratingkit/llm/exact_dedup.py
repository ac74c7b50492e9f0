"""Exact de-duplication: a Bloom filter finds the texts worth shuffling.

A first pass hashes every text into the slots of a counting filter and keeps
the slots that were hit at least twice. A text can only have a copy if all of
its slots are among them. The second pass sends those texts to an exact
grouping by SHA-256; all other rows go straight to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import write_parquet
from .bloom import bitmaps, block_count, block_of, has_all_slots, slots_of
from .corpus import SPACES, read_corpus


def repeated_slots(digests: DataFrame, hashes: int) -> DataFrame:
    """The filter: per block, a bitmap of the slots that were hit at least twice."""
    hits = (digests.select("block", F.explode(slots_of(F.col("digest"), hashes)).alias("slot"))
            .groupBy("block", "slot").agg(F.count(F.lit(1)).alias("hits")))
    return bitmaps(hits.where("hits > 1"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hashes: int = 2, max_filter_mb: int = 128) -> DataFrame:
    """Which rows hold the same text, and which row of each group stays.

    Texts are equal if they are identical once ASCII white space is deleted; a
    null text counts as empty, and all empty texts are equal. Of equal texts,
    the one with the most characters stays, then the smallest id (null ids
    last); of rows that repeat id and text, exactly one stays.

    Returns one row per input row: the id column, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. An empty table gives an empty result.

    The filter has 16 bits a row, up to ``max_filter_mb``, which bounds what is
    broadcast. On larger tables more rows without a copy pass the filter and
    are shuffled; the result is the same.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.char_length(text).alias("chars"),
        F.sha2(F.translate(text, SPACES, ""), 256).alias("digest"),
        F.monotonically_increasing_id().alias("row"))
    rows = write_parquet(rows, None, "text_digests")
    rows = rows.withColumn("block", block_of(F.col("digest"), block_count(rows.count(), max_filter_mb)))

    probed = rows.join(F.broadcast(repeated_slots(rows, hashes)), "block", "left")
    repeated = has_all_slots(F.col("bitmap"), slots_of(F.col("digest"), hashes))
    candidates = probed.where(repeated).drop("bitmap")
    single = probed.where(~repeated)

    best = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"), F.col("row")))
    groups = candidates.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"),
                                              best.alias("best"))
    # Joined from a table, not from the aggregate, so that Spark can split a text with many copies.
    groups = write_parquet(groups, None, "text_groups")
    grouped = candidates.join(groups, "digest").select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))
    return single.select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        F.col("digest").alias("text_sha256")).unionByName(grouped)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equal texts of ``documents`` and the row that stays of each group."""
    return exact_duplicates(read_corpus(spark, data_dir))
