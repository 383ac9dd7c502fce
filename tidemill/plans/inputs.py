"""Input readers and constants shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tidemill.functions.columns import ColumnOrName, alias_columns
from tidemill.functions.numbers import finite_or_null
from tidemill.functions.times import TimeRange, utc
from tidemill.operators.relational import spread
from tidemill.operators.series.points import SERIES, deduplicate_readings
from tidemill.sources.tables import read_table

# Time range covered by the dashboard and alert queries.
MONITORING_START = utc(2018, 1, 19)
MONITORING_END = utc(2018, 1, 23)
LAST_DAY_START = utc(2018, 1, 22)
ALERT_PERIOD = TimeRange(MONITORING_START, MONITORING_END, "right")

# Number of classes predicted by the served models.
CLASSES = 3


def _model_config(name: str, threshold: float) -> dict:
    return {"name": name, "kind": "mean_threshold", "threshold": threshold}


# The served graph: an A/B test of a baseline against a bandit that routes to one of two models or an ensemble.
_ENSEMBLE = {
    "name": "ensemble",
    "kind": "average",
    "children": [_model_config("member_a", 0.2), _model_config("member_b", 0.7)],
}
_BANDIT = {
    "name": "bandit",
    "kind": "recorded_route",
    "children": [
        _model_config("model_a", 0.4),
        _model_config("model_b", 0.6),
        _ENSEMBLE,
    ],
}
_AB_TEST = {
    "name": "ab",
    "kind": "recorded_route",
    "children": [_model_config("baseline", 0.5), _BANDIT],
}
SERVED_GRAPH = {"name": "scaler", "kind": "rescale", "children": [_AB_TEST]}


def all_points(spark: SparkSession, folder: str, keep_nulls: bool = False) -> DataFrame:
    """Read the deduplicated points of every series that has readings."""
    return deduplicate_readings(
        read_table(spark, folder, "metric_points"), keep_nulls=keep_nulls
    )


def read_selected_points(
    spark: SparkSession,
    folder: str,
    condition: Column,
    keep_nulls: bool = False,
    **labels: ColumnOrName,
) -> DataFrame:
    """Read deduplicated points for the catalog series matching ``condition``, with labels from their name and tags."""
    series_df = (
        read_table(spark, folder, "metric_series")
        .filter(condition)
        .select(SERIES, *alias_columns(labels))
    )
    return deduplicate_readings(
        read_table(spark, folder, "metric_points"), series_df, keep_nulls
    )


def has_name(*names: str) -> Column:
    """Return a predicate that matches series with any of the given names."""
    return col("name").isin(*names)


def read_logged_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw requests and responses from the prediction log, partitioned for parsing on all cores."""
    log_df = read_table(spark, folder, "prediction_log")
    return spread(
        log_df.select("log_id", "client_id", "puid", "ts", "request", "response")
    )


def read_request_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prediction log, setting non-finite latencies to null and defaulting ``device`` to ``missing``."""
    cleaned_columns = {
        "latency_ms": finite_or_null("latency_ms"),
        "device": coalesce("caller.device", lit("missing")),
    }
    return read_table(spark, folder, "prediction_log").withColumns(cleaned_columns)
