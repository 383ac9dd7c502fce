"""Queries that prepare daily revenue for forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, ln, transform

from tidemill.functions.numbers import round_decimals
from tidemill.operators import revenue
from tidemill.operators.evaluation import forecast_errors
from tidemill.operators.relational import spread
from tidemill.operators.revenue import SITE_DAY
from tidemill.sources.tables import read_table
from tidemill.storage import materialize

_DECIMALS = 6


def revenue_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples with daily log revenue as the target.

    The features are the log revenues and calendar covariates of the previous 56 valid days.
    """
    log_revenue = _load_valid_days(spark, data_dir).withColumn(
        "revenue", round_decimals(ln("revenue"), _DECIMALS)
    )
    windows = revenue.lag_windows(log_revenue).withColumnsRenamed(
        {"history": "log_history", "revenue": "target"}
    )
    return windows.select(*SITE_DAY, "split", "log_history", "covariates", "target")


def revenue_standardized_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize revenue lag windows to z-scores, using statistics from each site's training split only."""
    windows = revenue.lag_windows(_load_valid_days(spark, data_dir))
    scaled = revenue.standardize(
        windows, "history", ["site_id"], col("split") == "train", "z_history"
    )
    rounded = scaled.withColumn(
        "z_history", transform("z_history", lambda score: F.round(score, _DECIMALS))
    )
    return rounded.select(
        *SITE_DAY, "split", "z_history", element_at("z_history", -1).alias("z_latest")
    )


def forecast_error_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of three naive forecasts on each site's test split, as baselines for a trained model."""
    test_windows = revenue.lag_windows(_load_valid_days(spark, data_dir)).filter(
        col("split") == "test"
    )
    return forecast_errors(
        revenue.simple_forecasts(test_windows), ["site_id", "method"]
    )


def _load_valid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        materialize(revenue.usable_days(read_table(spark, data_dir, "daily_revenue"))),
        "site_id",
    )
