"""Deltas and rates between consecutive points. The column functions expect the columns added by ``with_previous``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidemill.functions.columns import holds
from tidemill.functions.times import SECOND, seconds_between
from tidemill.operators.ordered import (
    OrderedGroups,
    Scan,
    order_groups,
    last_non_null,
    previous,
)
from tidemill.operators.relational import lookup_join, union_all
from tidemill.operators.series.points import BY_SERIES


def with_previous(points_df: DataFrame, **scans: Scan) -> OrderedGroups:
    """Add the lagged value (``previous``) and timestamp (``previous_ts``), plus any extra ``scans`` in the same pass."""
    return order_groups(points_df, BY_SERIES, ["ts"]).scan(
        previous=previous("value"), previous_ts=previous("ts"), **scans
    )


def elapsed(unit: timedelta = SECOND) -> Column:
    """Return the time since the previous point, measured in ``unit``."""
    return seconds_between("previous_ts", "ts") / unit.total_seconds()


def changed() -> Column:
    """Return whether the current and previous values are both non-null and differ."""
    return holds(col("value") != col("previous"))


def difference(
    non_negative: bool = False,
    counter_max: float | None = None,
    reset_above: float | None = None,
) -> Column:
    """Return the delta from the previous point.

    If ``counter_max`` is given, a decrease is treated as a counter wraparound after that value. Otherwise, a decrease
    returns null if ``non_negative`` is set. A wraparound that implies a rate above ``reset_above`` per second is
    treated as a counter reset and returns 0.
    """
    delta = col("value") - col("previous")
    if counter_max is None:
        return when(delta >= 0, delta) if non_negative else delta
    wrapped_delta = when(col("previous") <= counter_max, delta + counter_max + 1)
    return (
        when(delta >= 0, delta)
        .when(wrapped_delta > elapsed() * reset_above, 0.0)
        .otherwise(wrapped_delta)
    )


def rate(
    unit: timedelta = SECOND,
    non_negative: bool = False,
    counter_max: float | None = None,
    reset_above: float | None = None,
) -> Column:
    """Return the rate of change: the ``difference`` per ``unit`` of time."""
    return try_divide(difference(non_negative, counter_max, reset_above), elapsed(unit))


def counter_increase() -> Column:
    """Return the counter increase. A decrease is treated as a reset to zero, so the increase is the current value."""
    return when(difference() < 0, col("value")).otherwise(difference())


def asof_join(
    left_df: DataFrame, points_df: DataFrame, by: Sequence[str] = BY_SERIES
) -> DataFrame:
    """Join each left row to the ``point_ts`` and ``value`` of the latest point at or before its ``ts``.

    Rows before the first point fall back to that point. Rows whose series has no points are dropped. Both inputs are
    unioned, so the join costs a single sort regardless of how many rows a series has on either side.
    """
    right_df = points_df.select(
        *by, "ts", struct(col("ts").alias("point_ts"), "value").alias("_point")
    )
    is_left_row = col("_point").isNull()
    # The hash tiebreaker lets many left rows with the same timestamp be split across slices.
    ordered_groups = order_groups(
        union_all([left_df, right_df]),
        by,
        ["ts", is_left_row, xxhash64(*left_df.columns)],
    )
    first_point = struct(
        F.min("ts").alias("point_ts"), min_by("_point.value", "ts").alias("value")
    )
    fallback_df = (
        ordered_groups.rows.filter(~is_left_row)
        .groupBy(*by)
        .agg(first_point.alias("_first"))
    )
    joined_df = lookup_join(
        ordered_groups.scan(_latest=last_non_null("_point")).rows.filter(is_left_row),
        fallback_df,
        by,
    )
    return joined_df.withColumn("_point", coalesce("_latest", "_first")).select(
        *left_df.columns, "_point.*"
    )
