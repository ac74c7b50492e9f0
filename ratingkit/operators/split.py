"""Seeded, partition-independent hold-out, K-fold and reader-sample splits.

Membership is decided by the rank of a seeded 64-bit hash of the key, so the
same seed and rows always give the same split however the data is
partitioned, and the sizes are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .aggregates import global_rank


def seeded_hash(seed: int, *cols: str):
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def _ranked(df: DataFrame, key: str, seed: int) -> DataFrame:
    keyed = df.select(key).withColumn("_h", seeded_hash(seed, key))
    return global_rank(keyed, [F.asc("_h"), F.asc(key)]).drop("_h")


def holdout_split(df: DataFrame, ratio: float = 0.1, seed: int = 0,
                  key: str = "row_id") -> DataFrame:
    """Exactly ceil(n * ratio) rows get split 'valid', the rest 'train'.

    ``n`` is counted on the checkpointed ranking, not by another pass over
    the input.
    """
    ranked = _ranked(df, key, seed)
    n = ranked.count()
    n_valid = math.ceil(n * ratio) if ratio > 0 else 0
    return ranked.select(key, F.when(F.col("rank") <= n_valid, "valid")
                         .otherwise("train").alias("split"))


def kfold_assign(df: DataFrame, k: int = 5, seed: int = 0, key: str = "row_id") -> DataFrame:
    """Folds 0..k-1 whose sizes differ by at most one."""
    ranked = _ranked(df, key, seed)
    return ranked.select(key, F.pmod(F.col("rank") - 1, F.lit(k)).cast("int").alias("fold"))


def sample_users(df: DataFrame, fraction: float = 0.1, seed: int = 0,
                 user: str = "user_id", key: str = "row_id") -> DataFrame:
    """All rows of floor(users * fraction) seeded-random readers become 'valid'."""
    ranked = _ranked(df.select(user).distinct(), user, seed)
    u = ranked.count()
    n_pick = math.floor(u * fraction)
    picked = ranked.where(F.col("rank") <= n_pick).select(user, F.lit(True).alias("_pick"))
    return (df.select(key, user).join(picked, user, "left")
            .select(key, user, F.when(F.col("_pick"), "valid").otherwise("train").alias("split")))
