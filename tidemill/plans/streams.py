"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import flatten

from tidemill.functions.numbers import array_mean
from tidemill.operators.serving.graph import build_graph
from tidemill.plans.inputs import ALERT_PERIOD, SERVED_GRAPH
from tidemill.sources.tables import read_table, stream_table
from tidemill.storage import create_scratch_folder
from tidemill.streaming.bandit import StreamingBandit
from tidemill.streaming.metrics import StreamingAlertEvaluator, StreamingTimeBuckets
from tidemill.streaming.popularity import StreamingPopularity
from tidemill.streaming.predictions import StreamingOutlierDetector, PredictionLog


def stream_video_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily plays, impressions and popularity per video from the play event stream."""
    job = StreamingPopularity(spark, create_scratch_folder(spark, "live-popularity"))
    job.start(
        stream_table(spark, folder, "play_events"),
        read_table(spark, folder, "video_catalog"),
    ).awaitTermination()
    return job.read()


def stream_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each series into five-minute buckets, accounting for late and corrected data points."""
    job = StreamingTimeBuckets(spark, create_scratch_folder(spark, "live-buckets"))
    job.start(stream_table(spark, folder, "metric_points")).awaitTermination()
    return job.read()


def stream_alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute state transitions for all alert rules, accounting for late and corrected data points."""
    rules_df = read_table(spark, folder, "alert_rules")
    series_df = read_table(spark, folder, "metric_series")
    job = StreamingAlertEvaluator(
        create_scratch_folder(spark, "live-alerts"), rules_df, series_df, ALERT_PERIOD
    )
    job.start(stream_table(spark, folder, "metric_points")).awaitTermination()
    job.catch_up()
    return job.read()


def stream_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inference graph's outcome and mean score for each client and request ID."""
    job = PredictionLog(
        spark,
        create_scratch_folder(spark, "live-predictions"),
        build_graph(SERVED_GRAPH),
    )
    job.start(stream_table(spark, folder, "prediction_log")).awaitTermination()
    mean_score = array_mean(flatten("output")).alias("mean_score")
    return job.read().select(
        "client_id", "puid", "log_id", "ts", "outcome", "instances", mean_score
    )


def stream_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instance's outlier score against its client's history at arrival time."""
    job = StreamingOutlierDetector(spark, create_scratch_folder(spark, "live-outliers"))
    job.start(stream_table(spark, folder, "prediction_log")).awaitTermination()
    return job.read()


def stream_bandit_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bandit statistics from feedback given within one hour of its request."""
    job = StreamingBandit(spark, create_scratch_folder(spark, "live-bandit"))
    streams = [
        stream_table(spark, folder, name)
        for name in ("prediction_log", "prediction_feedback")
    ]
    job.start(*streams).awaitTermination()
    return job.read()
