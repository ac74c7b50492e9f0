"""Jobs over ratings that arrive in numbered deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import refresh as R
from ..session import run_folder
from ..sources.tables import read_table
from . import common as C


def refresh_reader_factors(spark: SparkSession, data_dir: str, model: str = "gmf", penalty: float = 10.0) -> DataFrame:
    """Every reader's bias and factors, updated from the delivered ratings without training anew."""
    head = read_table(spark, data_dir, "factor_heads").where(F.col("model") == model).first()
    if head is None:
        raise ValueError(f"no stored model named {model}")
    return R.refresh_readers(R.first_valid_copies(read_table(spark, data_dir, "feed_deliveries")),
                             read_table(spark, data_dir, "reader_factors"), read_table(spark, data_dir, "book_factors"),
                             head["global_bias"], head["head"], head["use_bias"], penalty)


def rolling_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of every delivery from the earlier ones; ``errors`` beside them reports the RMSE per delivery."""
    out_dir = out_dir or run_folder(spark, "backtest")
    lines = C.write_parquet(R.first_valid_copies(read_table(spark, data_dir, "feed_deliveries")), None, "delivered_lines")
    forecast = C.write_parquet(R.rolling_forecast(C.train(spark, data_dir), lines), os.path.join(out_dir, "forecast"), "")
    C.write_parquet(R.forecast_errors(forecast), os.path.join(out_dir, "errors"), "")
    return forecast
