"""Node alerting job that evaluates six rules against metric readings and generates notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, lit, try_divide, when

from tidemill.functions.columns import all_of, holds, stack_rows
from tidemill.functions.labels import tag
from tidemill.functions.times import MINUTE
from tidemill.jobs.alerting import Notifications
from tidemill.operators.alerts import VALUE_DECIMALS, find_sustained_intervals
from tidemill.operators.notifications import NotificationTiming
from tidemill.operators.relational import union_all
from tidemill.operators.series import changes
from tidemill.operators.series.combine import pivot_series
from tidemill.operators.series.points import SERIES, deduplicate_readings
from tidemill.storage import scratch_scope

# Readings older than this are stale and no longer represent the current state.
_STALE_AFTER = 5 * MINUTE


def notify(
    series: DataFrame,
    readings: DataFrame,
    path: str,
    timing: NotificationTiming = NotificationTiming(),
) -> DataFrame:
    """Evaluate all node rules, append new messages to ``path`` and return all stored messages."""
    notifications = Notifications(series.sparkSession, path, timing)
    with scratch_scope():
        cpu_alerts = detect_cpu_alerts(series, readings).withColumn("rule", lit("cpu"))
        notifications.record(
            union_all([detect_resource_alerts(series, readings), cpu_alerts])
        )
    return notifications.messages()


def detect_resource_alerts(series: DataFrame, readings: DataFrame) -> DataFrame:
    """Find intervals where a node was down for a minute, or memory, swap or disk usage exceeded 75% for two minutes."""
    inputs = {
        "up": "up",
        **{
            name: f"node_memory_{name}"
            for name in ("MemTotal", "MemFree", "Cached", "SwapTotal", "SwapFree")
        },
        **{f"root_{stat}": f"node_filesystem_{stat} /" for stat in ("size", "free")},
        **{
            f"data_{stat}": f"node_filesystem_{stat} /data-disk"
            for stat in ("size", "free")
        },
    }
    source = concat_ws(
        " ", "name", when(col("name").startswith("node_filesystem_"), tag("mountpoint"))
    )
    labels = series.select(
        SERIES, tag("instance").alias("instance"), source.alias("source")
    ).dropna(subset="instance")
    points = deduplicate_readings(
        readings, labels.filter(col("source").isin(*inputs.values()))
    )

    def build_usage_rule(rule: str, total_col: str, *free_cols: str) -> dict:
        usage_ratio = try_divide(
            sum((-col(name) for name in free_cols), col(total_col)), total_col
        )
        has_all_inputs = all_of(
            col(name).isNotNull() for name in (total_col, *free_cols)
        )
        return {
            "rule": rule,
            "value": usage_ratio,
            "holds": when(has_all_inputs, holds(usage_ratio > 0.75)),
        }

    rules = [
        {"rule": "instance_down", "value": col("up"), "holds": col("up") == 0},
        build_usage_rule("memory", "MemTotal", "MemFree", "Cached"),
        build_usage_rule("swap", "SwapTotal", "SwapFree"),
        build_usage_rule("root_disk", "root_size", "root_free"),
        build_usage_rule("data_disk", "data_size", "data_free"),
    ]
    evaluations = pivot_series(points, ["instance"], "source", inputs).select(
        "instance", "ts", stack_rows(rules)
    )
    hold_seconds = when(col("rule") == "instance_down", 60).otherwise(120)
    return find_sustained_intervals(
        evaluations.dropna(subset="holds"),
        ["rule", "instance"],
        hold_seconds,
        _STALE_AFTER,
    ).drop("peak")


def detect_cpu_alerts(series: DataFrame, readings: DataFrame) -> DataFrame:
    """Find intervals where a node's CPU usage, derived from its idle counters, exceeded 75% for two minutes."""
    is_idle_counter = (
        (col("name") == "node_cpu")
        & (tag("component") == "node-exporter")
        & (tag("mode") == "idle")
    )
    labels = (
        series.filter(is_idle_counter)
        .select(SERIES, tag("instance").alias("instance"))
        .dropna(subset="instance")
    )
    fresh_points = changes.with_previous(
        deduplicate_readings(readings, labels)
    ).rows.filter(changes.elapsed(_STALE_AFTER) < 1)
    usage = F.round(
        100 - 100 * avg(changes.counter_increase() / changes.elapsed()), VALUE_DECIMALS
    )
    evaluations = fresh_points.groupBy("instance", "ts").agg(
        usage.alias("value"), (usage > 75).alias("holds")
    )
    return find_sustained_intervals(
        evaluations, ["instance"], 120, _STALE_AFTER
    ).withColumnRenamed("peak", "peak_usage")
