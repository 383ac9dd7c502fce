"""Queries for alerts and dashboard annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, inline

from tidemill.functions.times import TimeRange
from tidemill.jobs import node_alerts
from tidemill.jobs.alerting import AlertHistory
from tidemill.operators import alerts, annotations
from tidemill.plans.inputs import (
    ALERT_PERIOD,
    MONITORING_END,
    MONITORING_START,
    has_name,
    read_selected_points,
)
from tidemill.sources.tables import read_table
from tidemill.storage import create_scratch_folder

_ANNOTATED_PERIOD = TimeRange(MONITORING_START, MONITORING_END, "both")


def rejected_alert_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid rules, which can never fire, each with its first validation error."""
    return alerts.rejected_rules(read_table(spark, folder, "alert_rules"))


def alert_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every condition of every active rule at each evaluation tick."""
    evaluations_df = alerts.evaluate_conditions(
        *_read_alert_inputs(spark, folder), ALERT_PERIOD
    )
    return evaluations_df.select(
        "alert_id",
        "tick",
        "position",
        "series_count",
        "matches",
        "firing",
        "no_data",
        "failed",
    )


def alert_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of every active rule at each evaluation tick."""
    states_df = alerts.compute_rule_states(
        alerts.evaluate_conditions(*_read_alert_inputs(spark, folder), ALERT_PERIOD)
    )
    return states_df.select("alert_id", "tick", "firing", "no_data", "state")


def alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state transitions recorded by the alerting job, flagging those that trigger a notification."""
    history = AlertHistory(spark, create_scratch_folder(spark, "alerts"))
    history.evaluate(*_read_alert_inputs(spark, folder), ALERT_PERIOD)
    return history.transitions()


def sustained_node_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals when a node was down for a minute, or its memory, swap or disk usage exceeded 75% for two."""
    return node_alerts.detect_resource_alerts(*_read_metric_tables(spark, folder))


def sustained_cpu_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals when a node's CPU usage, derived from its idle counter rates, exceeded 75% for two minutes."""
    return node_alerts.detect_cpu_alerts(*_read_metric_tables(spark, folder))


def node_alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per alert in each firing, reminder or resolved notification sent by the node rules."""
    notifications_df = node_alerts.notify(
        *_read_metric_tables(spark, folder),
        create_scratch_folder(spark, "notifications"),
    )
    return notifications_df.select("rule", "sent_at", inline("alerts"))


def annotation_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate annotation events and pair interval endpoints into regions for display on a dashboard."""
    return annotations.build_regions(
        annotations.deduplicate_events(_read_annotation_events(spark, folder)),
        _ANNOTATED_PERIOD,
    )


def find_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organisation's 100 latest manual annotations for production deployments."""
    matched_df = annotations.find_events(
        _read_annotation_events(spark, folder),
        _ANNOTATED_PERIOD,
        ["deploy", "env:prod"],
        from_alerts=False,
    )
    return matched_df.select("feed_id", "org_id", "place", "time_ms", "text")


def values_at_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values of a service's latency series as of each annotation tagged with that service."""
    series_filter = has_name("latency_ms")
    series_df = read_table(spark, folder, "metric_series").filter(series_filter)
    return annotations.values_at_events(
        _read_annotation_events(spark, folder),
        series_df,
        read_selected_points(spark, folder, series_filter),
        "service",
    )


def series_to_events(spark: SparkSession, folder: str) -> DataFrame:
    """Create an annotation for each restart reported by the ``restart_flag`` metric."""
    series_filter = has_name("restart_flag")
    events_df = annotations.series_to_events(
        read_selected_points(spark, folder, series_filter),
        read_table(spark, folder, "metric_series").filter(series_filter),
        title="{{service}} restarted",
        text="{{instance}} in {{env}}",
        tag_keys=["env", "zone"],
    )
    return events_df.withColumn("event_tags", array_join("event_tags", ","))


def _read_alert_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(spark, folder, "alert_rules"),
        *_read_metric_tables(spark, folder),
    ]


def _read_metric_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(spark, folder, name) for name in ("metric_series", "metric_points")
    ]


def _read_annotation_events(spark: SparkSession, folder: str) -> DataFrame:
    return annotations.with_time_ms(read_table(spark, folder, "annotations"))
