"""Grouping of each rule's alerts into notifications, computed in batch over the full alert history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemill.functions.numbers import floor_divide
from tidemill.functions.times import HOUR, MINUTE, SECOND, micros
from tidemill.operators.ordered import order_groups, previous, running_max
from tidemill.operators.relational import lookup_join, explode_range
from tidemill.storage import materialize

_GROUP_KEYS = ["rule", "first_check"]


@dataclass(frozen=True)
class NotificationTiming:
    """Alert group timing: the initial delay (``wait``), check interval (``every``) and repeat interval (``remind``)."""

    wait: timedelta = 30 * SECOND
    every: timedelta = 5 * MINUTE
    remind: timedelta = 3 * HOUR

    def __post_init__(self) -> None:
        if self.wait < timedelta(0) or min(self.every, self.remind) <= timedelta(0):
            raise ValueError(
                "the wait cannot be negative, and the intervals must be positive"
            )


def expand_alert_notifications(
    alerts: DataFrame, timing: NotificationTiming = NotificationTiming()
) -> DataFrame:
    """Expand each alert (rule, fired_at, last_at, ...) into one row per notification that includes it.

    An alert opens a group for its rule unless one is already open. Each check covers the alerts that have fired and
    have not yet been reported as resolved. A check sends a notification, at ``sent_at``, if an alert ``is_new``, an
    alert's ``status`` is resolved, or a reminder is due. A check with no firing alerts closes the group.
    """
    interval_us = micros(timing.every)
    checks_per_reminder = -(-timing.remind // timing.every)

    def first_check_after(time_us: Column) -> Column:
        return greatest(
            floor_divide(time_us - col("first_check"), interval_us) + 1, lit(0)
        )

    new_check = first_check_after(unix_micros("fired_at") - 1)
    resolved_check = first_check_after(unix_micros("last_at"))
    grouped = materialize(
        _with_first_check(alerts, timing).withColumns(
            {"new": new_check, "resolved": resolved_check}
        )
    )

    # From here on, a group has at most one row per check regardless of its alert count, so plain windows are safe.
    window = Window.partitionBy(*_GROUP_KEYS).orderBy("check")
    change_checks = grouped.select(
        *_GROUP_KEYS, explode(array("new", "resolved")).alias("check")
    ).distinct()
    change_checks = change_checks.withColumn(
        "quiet_until", coalesce(lead("check").over(window) - 1, "check")
    )
    notifications = explode_range(
        change_checks, "check", col("check"), col("quiet_until"), checks_per_reminder
    ).drop("quiet_until")
    notifications = materialize(
        notifications.withColumn("number", row_number().over(window).cast("long"))
    )

    for check_col in ("new", "resolved"):
        grouped = lookup_join(
            grouped,
            notifications.toDF(*_GROUP_KEYS, check_col, f"{check_col}_number"),
            [*_GROUP_KEYS, check_col],
        )
    expanded = explode_range(
        grouped, "number", col("new_number"), col("resolved_number"), 1
    )
    check = col("check")
    return lookup_join(expanded, notifications, [*_GROUP_KEYS, "number"]).select(
        *alerts.columns,
        timestamp_micros(col("first_check") + check * interval_us).alias("sent_at"),
        when(check == col("resolved"), "resolved").otherwise("firing").alias("status"),
        (check == col("new")).alias("is_new"),
    )


def _with_first_check(alerts: DataFrame, timing: NotificationTiming) -> DataFrame:
    """Add the time of the first check of each alert's group, in microseconds.

    When a group closes depends on when it opened, so each rule's history must be processed sequentially. Overlapping
    alerts are first merged into intervals, so the number of rows to process does not grow with fleet size.
    """
    wait_us = micros(timing.wait)
    interval_us = micros(timing.every)

    def assign_first_checks(intervals: pa.Table) -> pa.Table:
        intervals = intervals.sort_by("stretch")
        first_checks, closing_check = [], None
        for start, end in zip(
            intervals["stretch"].to_pylist(), intervals["end"].to_pylist()
        ):
            first_check = (
                start + wait_us
                if closing_check is None or start > closing_check
                else first_checks[-1]
            )
            first_checks.append(first_check)
            closing_check = (
                first_check
                + max((end - first_check) // interval_us + 1, 0) * interval_us
            )
        return intervals.drop_columns("end").append_column(
            "first_check", pa.array(first_checks)
        )

    ordered = order_groups(alerts, ["rule"], ["fired_at", *alerts.columns]).scan(
        _covered=running_max("last_at")
    )
    ordered = ordered.scan(_covered_before=previous("_covered"))
    is_start = coalesce(col("fired_at") > col("_covered_before"), lit(True))
    interval_rows = materialize(
        ordered.scan(stretch=running_max(when(is_start, unix_micros("fired_at")))).rows
    )
    intervals = interval_rows.groupBy("rule", "stretch").agg(
        F.max(unix_micros("last_at")).alias("end")
    )
    groups = intervals.groupBy("rule").applyInArrow(
        assign_first_checks, "rule string, stretch long, first_check long"
    )
    return lookup_join(interval_rows, groups, ["rule", "stretch"]).select(
        *alerts.columns, "first_check"
    )
