"""Reusable aggregate building blocks: modes, exact quantiles and global ranks.

Modes are computed as a grouped count followed by a ``min_by`` so that both
steps aggregate partially on the map side; a hot value never lands whole in
one task and no per-task hash map of every distinct value is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def mode_table(df: DataFrame, value: str, by: list[str] | None = None,
               out: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per ``by`` group, ties to the smallest.

    Returns columns ``by + [out]`` and, with ``count``, the winner's count as
    ``{out}_count``.
    """
    by = list(by or [])
    out = out or value
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")))
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")),
                    F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    res = counts.groupBy(*by).agg(best.alias("_best"))
    return res.select(*by, F.col("_best.v").alias(out),
                      F.col("_best.n").alias(f"{out}_count"))


def mode_value(df: DataFrame, value: str) -> Column:
    """A scalar-subquery column holding the table-wide mode of ``value``."""
    return mode_table(df, value).select(value).scalar()


def quantile_cols(c: str, probs=(0.25, 0.5, 0.75), names=("p25", "p50", "p75")):
    """Exact linearly interpolated percentiles (as pandas' default)."""
    return [F.percentile(F.col(c), p).alias(n) for p, n in zip(probs, names)]


def describe_aggs(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.percentile(x, 0.25).alias("p25"), F.percentile(x, 0.5).alias("p50"),
            F.percentile(x, 0.75).alias("p75"), F.max(x).alias("max")]


def global_rank(df: DataFrame, order: list[Column], weight: str | None = None,
                rank_col: str = "rank", cum_col: str = "cum") -> DataFrame:
    """Row number over a total order across the whole table, without one task.

    The rows are range-partitioned by the order (Spark samples balanced
    boundaries), numbered as they stand in their sorted partition, and offset by
    the sizes of the earlier partitions.  The numbered table is checkpointed
    first so the partition boundaries stay fixed between the two passes, even if
    an executor is lost and a stage recomputed.  With ``weight``, also returns
    the running sum of that column in the same order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    nparts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(nparts, *order).sortWithinPartitions(*order)
    # The upper bits of this number are the partition, the lower 33 the place in it.
    local = ranged.withColumn("_at", F.monotonically_increasing_id()).withColumn("_pid", F.shiftright("_at", 33))
    if weight is not None:
        w = Window.partitionBy("_pid").orderBy("_at").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_lcum", F.sum(F.col(weight)).over(w))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_psize"),
        *( [F.sum(F.col(weight)).alias("_psum")] if weight is not None else []))
    # One row per partition: the offsets table has a proven small size.
    wp = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_psize").over(wp), F.lit(0)).alias("_off"),
        *([F.coalesce(F.sum("_psum").over(wp), F.lit(0)).alias("_soff")]
          if weight is not None else []))
    res = local.join(F.broadcast(offsets), "_pid")
    res = res.withColumn(rank_col, F.col("_off") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    if weight is not None:
        res = res.withColumn(cum_col, F.col("_soff") + F.col("_lcum"))
    return res.drop("_pid", "_at", "_lcum", "_off", "_soff")
