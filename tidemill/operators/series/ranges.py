"""Aggregations over a trailing range ``(tick - span, tick]``, evaluated at regular ticks.

Each point is replicated to every tick whose range contains it. This replaces a range join with a plain aggregation,
most of which Spark computes map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    timestamp_micros,
    unix_micros,
)

from tidemill.functions.times import add_time, ceil_micros, micros, seconds_between
from tidemill.operators.relational import explode_range
from tidemill.operators.series.changes import (
    changed,
    counter_increase,
    difference,
    elapsed,
    with_previous,
)
from tidemill.operators.series.points import SERIES, materialize_by_series
from tidemill.operators.statistics import Statistic, summarize, zero_if_constant


def with_covering_ticks(
    points: DataFrame, span_micros: int, step_micros: int
) -> DataFrame:
    """Explode each point into one row per ``tick`` whose range contains it. Ticks are epoch-aligned steps."""
    start = unix_micros("ts")
    end = unix_micros("ts") + span_micros - 1
    ticks = explode_range(
        points, "tick", ceil_micros(start, step_micros), end, step_micros
    )
    return ticks.withColumn("tick", timestamp_micros("tick"))


def aggregate_over_time(
    points: DataFrame,
    span: timedelta,
    step: timedelta,
    statistics: Mapping[str, Statistic],
) -> DataFrame:
    """Compute statistics per series over each tick's range, omitting empty ranges."""
    ticks = with_covering_ticks(
        materialize_by_series(points), micros(span), micros(step)
    )
    return summarize(ticks, [SERIES, "tick"], statistics)


def counter_range_rates(
    points: DataFrame, span: timedelta, step: timedelta
) -> DataFrame:
    """Compute counter rates, corrected for resets, over each range with at least two points.

    ``rate`` is per second. ``increase`` and the uncorrected ``delta`` are extrapolated to the full span.
    ``instant_rate`` and ``instant_delta`` use only the last two points.
    """
    ticks = with_covering_ticks(with_previous(points).rows, micros(span), micros(step))
    pairs = ticks.filter(col("previous_ts") > add_time("tick", -span))
    duration = seconds_between(F.min("previous_ts"), F.max("ts"))
    rate = F.sum(counter_increase()) / duration
    return pairs.groupBy(SERIES, "tick").agg(
        rate.alias("rate"),
        (rate * span.total_seconds()).alias("increase"),
        (
            (max_by("value", "ts") - min_by("previous", "ts"))
            * span.total_seconds()
            / duration
        ).alias("delta"),
        max_by(counter_increase() / elapsed(), "ts").alias("instant_rate"),
        max_by(difference(), "ts").alias("instant_delta"),
        count_if(difference() < 0).alias("resets"),
        count_if(changed()).alias("changes"),
    )


def linear_trend(
    points: DataFrame, span: timedelta, step: timedelta, ahead: timedelta
) -> DataFrame:
    """Fit a least-squares line to each range with at least two points.

    ``slope`` is per second, and ``predicted`` is the fitted value at ``tick + ahead``.
    """
    ticks = with_covering_ticks(points, micros(span), micros(step))
    # Measure time relative to the tick to keep the sums of squares small and limit precision loss.
    offset_seconds = seconds_between("tick", "ts")
    slope = zero_if_constant(col("value"), regr_slope("value", offset_seconds))
    trends = ticks.groupBy(SERIES, "tick").agg(
        count("value").alias("points"),
        slope.alias("slope"),
        (regr_intercept("value", offset_seconds) + slope * ahead.total_seconds()).alias(
            "predicted"
        ),
    )
    return trends.filter(col("points") >= 2)
