"""What newly delivered ratings say: refreshed reader factors and rolling forecasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import valid_rating


def first_valid_copies(deliveries: DataFrame) -> DataFrame:
    """One row per line that has a valid copy: that of the lowest delivery."""
    copy = F.struct("delivery", "user_id", "isbn", F.col("rating").cast("int").alias("rating"))
    return deliveries.where(valid_rating()).groupBy("row_id").agg(F.min_by(copy, "delivery").alias("copy")).select(
        "row_id", "copy.*")


def refresh_readers(ratings: DataFrame, readers: DataFrame, books: DataFrame, base: float, head: list[float],
                    use_bias: bool, penalty: float = 10.0) -> DataFrame:
    """Readers' biases and factors fitted to new ratings, while books and head stay.

    The new values minimize the squared error over the reader's new ratings plus
    ``penalty`` times the squared distance to the stored values, which are zeros
    for new readers and null factors. Readers without new ratings keep theirs.

    Ratings become the sums of a small linear system per reader, which Spark adds
    up before it shuffles, so one reader's many ratings never meet in one task.
    """
    width = len(head) + 1
    # The reader's bias is the first of the unknowns.
    inputs = [F.lit(float(use_bias)), *[F.lit(float(h)) * F.coalesce(F.get("factors", F.lit(d)).cast("double"), F.lit(0.0))
                                       for d, h in enumerate(head)]]
    rest = F.col("rating") - F.lit(float(base)) - F.coalesce("bias", F.lit(0.0)) * F.lit(float(use_bias))
    rows = ratings.select("user_id", "isbn", "rating").join(books.select("isbn", "bias", "factors"), "isbn", "left").select(
        "user_id", rest.alias("y"), *[x.alias(f"x{d}") for d, x in enumerate(inputs)])
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_new"),
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in pairs],
        *[F.sum(F.col(f"x{i}") * F.col("y")).alias(f"y{i}") for i in range(width)])
    sums = sums.select("user_id", "n_new", F.array(*[f"s{i}_{j}" for i, j in pairs]).alias("squares"),
                       F.array(*[f"y{i}" for i in range(width)]).alias("products"))
    upper = tuple(np.array(pairs).T)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            stored = np.zeros((len(batch), width))
            stored[:, 0] = batch["bias"].fillna(0.0)
            for row, factors in enumerate(batch["factors"]):
                if factors is not None:
                    stored[row, 1:] = factors
            left = np.zeros((len(batch), width, width))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = np.stack(batch["squares"])
            right = np.stack(batch["products"]) - np.einsum("nij,nj->ni", left, stored)
            new = stored + np.linalg.solve(left + penalty * np.eye(width), right[:, :, None])[:, :, 0]
            yield pd.DataFrame({"user_id": batch["user_id"], "n_new": batch["n_new"], "bias": new[:, 0],
                                "factors": list(new[:, 1:])})

    readers = readers.select("user_id", F.col("bias").cast("double").alias("bias"),
                             F.col("factors").cast("array<double>").alias("factors"))
    refreshed = sums.join(readers, "user_id", "left").mapInPandas(
        solve, "user_id bigint, n_new bigint, bias double, factors array<double>")
    kept = readers.join(sums.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.lit(0).cast("long").alias("n_new"), "bias", "factors")
    return refreshed.unionByName(kept)


def _earlier(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Number and sum of the ratings in earlier deliveries, for every key and delivery with ratings."""
    before = Window.partitionBy(*keys).orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    sums = lines.groupBy(*keys, "delivery").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return sums.select(*keys, "delivery", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "total")])


def rolling_forecast(history: DataFrame, lines: DataFrame, damping: float = 10.0) -> DataFrame:
    """Each delivery's ratings predicted from all earlier ones.

    The model is the mean of all earlier ratings plus the damped deviations of the
    reader and the book. It needs only sums, which are cumulated over the deliveries
    per reader and per book: all deliveries are forecast in one pass. Adds
    ``predict``, between 1 and 10, and ``baseline``, the mean alone. With neither
    history nor earlier deliveries, both are the middle of the scale.
    """
    known = history.select(F.lit(0).alias("delivery"), "user_id", "isbn", "rating").unionByName(
        lines.select("delivery", "user_id", "isbn", "rating"))
    overall = _earlier(known.withColumn("all", F.lit(1)), ["all"]).select(
        "delivery", F.when(F.col("n") > 0, F.col("total") / F.col("n")).otherwise(F.lit(5.5)).alias("baseline"))
    rows = lines.join(F.broadcast(overall), "delivery")  # one row per delivery
    predict = F.col("baseline")
    for key in ("user_id", "isbn"):
        sums = _earlier(known, [key]).where("delivery > 0").select(
            key, "delivery", F.col("n").alias(f"{key}_n"), F.col("total").alias(f"{key}_total"))
        rows = rows.join(sums, [key, "delivery"])
        predict += (F.col(f"{key}_total") - F.col(f"{key}_n") * F.col("baseline")) / (F.col(f"{key}_n") + F.lit(damping))
    return rows.select("row_id", "delivery", "user_id", "isbn", "rating",
                       F.least(F.greatest(predict, F.lit(1.0)), F.lit(10.0)).alias("predict"), "baseline")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Per delivery: ratings, and the RMSE of the forecast and of its baseline."""
    return forecast.groupBy("delivery").agg(F.count(F.lit(1)).alias("n"), *[
        F.sqrt(F.avg(F.pow(F.col(c) - F.col("rating"), 2))).alias(f"{c}_rmse") for c in ("predict", "baseline")])
