"""Bloom filters made of SQL bitmaps, to keep rows out of a shuffle that cannot match.

A filter is a small table of 4 KB blocks. A key belongs to one block and sets a
few bits in it. The table has 16 bits a key up to a size limit, which bounds
what is broadcast; beyond it more rows pass, and no matching row is ever lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import write_parquet

#: Bits of one block: what ``bitmap_construct_agg`` returns.
BLOCK_BITS, BLOCKS_PER_MB = 32_768, 256


def block_count(keys: int, max_mb: int = 128) -> int:
    return min(max(1, math.ceil(16 * keys / BLOCK_BITS)), max_mb * BLOCKS_PER_MB)


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def slots_of(key: Column, hashes: int = 2) -> Column:
    """The key's positions in its block."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(k)), F.lit(BLOCK_BITS)) for k in range(1, hashes + 1)])


def bitmaps(slots: DataFrame) -> DataFrame:
    """The filter itself, from rows of ``block`` and ``slot``."""
    return slots.groupBy("block").agg(F.bitmap_construct_agg(F.col("slot")).alias("bitmap"))


def has_all_slots(bitmap: Column, slots: Column) -> Column:
    """Whether all positions are set; false where the key's block is missing."""
    def is_set(slot: Column) -> Column:
        byte = F.substring(bitmap, (F.floor(slot / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (slot % 8).cast("int")) == 1
    return F.coalesce(F.forall(slots, is_set), F.lit(False))


def mark_possible(df: DataFrame, key: Column, keys: DataFrame, max_mb: int = 128) -> DataFrame:
    """``df`` with ``possible``: false only where ``key`` is surely not in ``keys``.

    ``keys`` is a written table whose first column holds the keys; it is read twice.
    """
    known, blocks = F.col(keys.columns[0]), block_count(keys.count(), max_mb)
    table = write_parquet(bitmaps(keys.select(
        block_of(known, blocks).alias("block"), F.explode(slots_of(known)).alias("slot"))), None, "key_filter")
    table = table.select(F.col("block").alias("key_block"), F.col("bitmap").alias("key_bitmap"))
    return (df.join(F.broadcast(table), block_of(key, blocks) == F.col("key_block"), "left")
            .withColumn("possible", has_all_slots(F.col("key_bitmap"), slots_of(key)))
            .drop("key_block", "key_bitmap"))
