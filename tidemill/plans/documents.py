"""Dashboard queries that treat logged requests as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, desc, lit, when

from tidemill.functions.columns import alias_columns
from tidemill.functions.times import HOUR, TimeRange, parse_time, utc_date
from tidemill.operators import documents
from tidemill.operators.documents import TermsAggregation
from tidemill.operators.recommend.plays import SERVER_TIME_FORMAT
from tidemill.operators.relational import spread, top_rows
from tidemill.operators.series.gaps import fill_gaps
from tidemill.operators.series.points import table_to_series
from tidemill.plans.inputs import (
    MONITORING_END,
    MONITORING_START,
    read_logged_messages,
    read_request_documents,
)
from tidemill.sources.tables import read_table
from tidemill.sources.warehouse import run_sql
from tidemill.storage import materialize

# Example user-written panel query: mean latency per client, with time rounded to the nearest panel interval.
LATENCY_PANEL = """
SELECT floor(unix_micros(ts) / 1e6 / :interval_seconds + 0.5) * :interval_seconds AS time,
    client_id AS metric,
    avg(latency_ms) FILTER (WHERE abs(latency_ms) < double('infinity')) AS value
FROM {requests}
WHERE ts BETWEEN :time_from AND :time_to
GROUP BY 1, 2"""


def dashboard_sql_series(spark: SparkSession, folder: str) -> DataFrame:
    """Run a panel's SQL over the monitoring period and return hourly series, filling missing hours with 0."""
    tables = {"requests": read_table(spark, folder, "prediction_log")}
    result_df = run_sql(
        spark,
        LATENCY_PANEL,
        tables,
        TimeRange(MONITORING_START, MONITORING_END, "both"),
        HOUR,
    )
    series_df = table_to_series(result_df).withColumnRenamed("ts", "bucket")
    filled_df = fill_gaps(
        series_df, HOUR, ["series"], TimeRange(MONITORING_START, MONITORING_END)
    )
    return filled_df.withColumn(
        "value", when(col("filled"), 0.0).otherwise(col("value"))
    )


def nested_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly request counts and latency for the top 3 devices of each of the top 10 clients.

    Clients and devices are ranked by request count. The first and last hourly buckets are dropped.
    """
    period = TimeRange(MONITORING_START, MONITORING_END)
    requests_df = read_request_documents(spark, folder).filter(period.contains("ts"))
    filtered_df = documents.filter_to_top_terms(
        requests_df, [TermsAggregation("client_id", 10), TermsAggregation("device", 3)]
    )
    metrics = {"avg_latency": avg("latency_ms"), "max_latency": F.max("latency_ms")}
    return documents.date_histogram(
        filtered_df, period, HOUR, metrics, by=["client_id", "device"], trim=1
    )


def busy_video_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly buckets with at least two raw player events for the top 500 videos by event count.

    Events with a null video id are grouped under the term ``missing``.
    """
    events_df = read_table(spark, folder, "play_events").select(
        col("vid").alias("term"), "servertime"
    )
    ts = parse_time("servertime", *SERVER_TIME_FORMAT).alias("ts")
    parsed_df = materialize(spread(events_df).select("term", ts)).dropna(subset="ts")
    video_agg = TermsAggregation("term", size=0, missing="missing")
    top_videos_df = documents.top_terms(parsed_df, video_agg).select(
        "term", "place", col("doc_count").alias("term_count")
    )
    top_video_events_df = video_agg.filled(parsed_df).join(top_videos_df, "term")
    hourly_df = documents.date_histogram(
        top_video_events_df, None, HOUR, {}, by=top_videos_df.columns, min_count=2
    )
    return hourly_df.select("term", "bucket", "place", "term_count", "doc_count")


def filter_bucket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily latency statistics for all, failed, slow and mobile requests."""
    filters = {
        "all": lit(True),
        "errors": col("status") >= 400,
        "slow": col("latency_ms") > 100,
        "mobile": col("device").isin("phone", "tablet"),
    }
    requests_df = read_request_documents(spark, folder).withColumn(
        "log_day", utc_date("ts")
    )
    return documents.filter_buckets(
        requests_df,
        filters,
        documents.extended_statistics(col("latency_ms")),
        ["log_day"],
    )


def geohash_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the request count and mean latency per geohash cell of about 150 km."""
    metrics = {"avg_latency": avg("latency_ms")}
    return documents.geohash_grid(
        read_request_documents(spark, folder), "caller.lat", "caller.lon", 3, metrics
    )


def latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate latency percentiles per client and day."""
    percentiles = documents.approximate_percentiles("latency_ms", (25, 50, 75, 95, 99))
    requests_df = read_request_documents(spark, folder).dropna(subset="latency_ms")
    by_client_day = requests_df.groupBy("client_id", utc_date("ts").alias("log_day"))
    return by_client_day.agg(
        count("*").alias("value_count"), *alias_columns(percentiles)
    )


def unique_viewers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the event count and approximate distinct viewer count per video from the raw play log."""
    events_df = read_table(spark, folder, "play_events").dropna(subset=["vid", "hid"])
    return events_df.groupBy("vid").agg(
        count("*").alias("event_count"),
        documents.approximate_distinct("hid").alias("viewers"),
    )


def flatten_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each request's JSON into one row per field, keyed by its dotted path."""
    return documents.flatten_json(
        read_logged_messages(spark, folder), "request", ["log_id"]
    )


def latest_requests_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 500 latest requests, ranked by descending latency, in pages of 100."""
    latest_df = (
        read_request_documents(spark, folder)
        .orderBy(desc("ts"), desc("log_id"))
        .limit(500)
    )
    ranked_df = top_rows(latest_df, [], [desc("latency_ms"), "log_id"], 500)
    page = ceil(col("place") / 100).cast("int").alias("page")
    return ranked_df.select("log_id", page, "place", "client_id", "ts", "latency_ms")
