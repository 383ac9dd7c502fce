"""Schemas and readers for the platform's tables, stored in one folder as ``NAME.parquet`` files or subfolders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_COLUMNS = (
    "vid vname videotype series updatenum duration storyplot issueyear studio language category area director star "
    "actor dubbing showhost showguest singer presenter taginfo score award goodsname goodsid goodsbrand goodsprice"
).split()
PLAY_COLUMNS = "servertime hid vid cmdid playevent errorcode realplaytime starttime endtime".split()

SCHEMAS = {
    "video_catalog": ", ".join(f"{name} string" for name in CATALOG_COLUMNS),
    "play_events": ", ".join(f"{name} string" for name in PLAY_COLUMNS),
    "sparse_samples": "line_id bigint, dataset string, line string",
    "model_weights": "step bigint, tensor string, row_no bigint, weights array<float>",
    "daily_revenue": (
        "report_id bigint, site_id bigint, business_date date, revenue double, "
        "weeknum int, month int, season int, holiday int"
    ),
    "prediction_log": (
        "log_id bigint, client_id string, puid string, ts timestamp, status int, latency_ms double, "
        "caller struct<device: string, lat: double, lon: double>, request string, response string"
    ),
    "prediction_feedback": "feedback_id bigint, puid string, ts timestamp, reward double, truth array<int>",
    "metric_series": "series_id bigint, name string, tags map<string, string>",
    "metric_points": "point_id bigint, series_id bigint, ts timestamp, value double",
    "alert_rules": (
        "alert_id bigint, org_id bigint, name string, paused boolean, frequency bigint, no_data_state string, "
        "error_state string, conditions array<struct<metric: string, service: string, lookback_s: int, "
        "reducer: string, evaluator: string, params: array<double>, operator: string>>"
    ),
    "annotations": (
        "feed_id bigint, annotation_id bigint, org_id bigint, dashboard_id bigint, alert_id bigint, "
        "region_id bigint, event_type string, epoch bigint, text string, tags array<string>"
    ),
    "task_attempts": (
        "attempt_id bigint, dag_id string, task_id string, execution_date timestamp, try_number int, state string, "
        "start_date timestamp, end_date timestamp, duration decimal(12,3), hostname string, pool string, "
        "executor_config binary, run_conf map<string, string>, run_state string, schedule_seconds int, "
        "is_active boolean, logged_at timestamp"
    ),
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Use a glob so the path can be a single file; a non-glob path must be a folder.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")
