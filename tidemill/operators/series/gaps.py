"""Regular time grids and gap filling. Expects bucketed input with one row per group and ``bucket``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    row_number,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tidemill.functions.times import (
    TimeRange,
    ceil_micros,
    ceil_time,
    micros,
    seconds_between,
)
from tidemill.operators.relational import lookup_join, explode_range
from tidemill.operators.series.points import BY_SERIES, SERIES


def with_time_grid(
    df: DataFrame,
    period: TimeRange,
    step_micros: Column | int,
    output_col: str = "tick",
) -> DataFrame:
    """Repeat each row for every epoch-aligned step within ``period``."""
    first_tick = ceil_micros(lit(micros(period.first)).cast("long"), step_micros)
    grid = explode_range(
        df, output_col, first_tick, lit(micros(period.last)), step_micros
    )
    return grid.withColumn(output_col, timestamp_micros(output_col))


def fill_gaps(
    buckets: DataFrame,
    step: timedelta,
    by: Sequence[str] = BY_SERIES,
    period: TimeRange | None = None,
) -> DataFrame:
    """Insert each group's missing buckets with null values and ``filled`` set to true. Existing rows are unchanged.

    The grid covers ``period``, starting at the bucket that contains its start. Without a period, it runs from each
    group's first row to its last.
    """
    window = Window.partitionBy(*by).orderBy("bucket")
    bucket_micros = unix_micros("bucket")
    step_micros = micros(step)
    if period is None:
        start = bucket_micros
        end = bucket_micros
        in_period = lit(True)
    else:
        start = lit(micros(period.first) // step_micros * step_micros)
        end = lit(micros(period.last))
        in_period = col("_at").between(start, end)
    fill_bounds = {
        "_from": when(
            row_number().over(window) == 1, least(bucket_micros, start)
        ).otherwise(bucket_micros),
        "_through": coalesce(
            lead(bucket_micros).over(window) - 1, greatest(bucket_micros, end)
        ),
    }
    grid = explode_range(
        buckets.withColumns(fill_bounds),
        "_at",
        col("_from"),
        col("_through"),
        step_micros,
    )
    is_filled = col("_at") != bucket_micros
    payload = [
        when(~is_filled, col(name)).alias(name)
        for name in buckets.columns
        if name not in (*by, "bucket")
    ]
    return grid.filter(~is_filled | in_period).select(
        *by,
        timestamp_micros("_at").alias("bucket"),
        *payload,
        is_filled.alias("filled"),
    )


def forward_fill(
    limit: timedelta | None = None, by: Sequence[str] = BY_SERIES
) -> Column:
    """Fill nulls with the last non-null value, provided it is at most ``limit`` old."""
    ts, value = _nearest_non_null(by, asc)
    return (
        value
        if limit is None
        else when(seconds_between(ts, "bucket") <= limit.total_seconds(), value)
    )


def linear_fill(
    limit: timedelta | None = None, by: Sequence[str] = BY_SERIES
) -> Column:
    """Fill nulls by linear interpolation, provided the surrounding non-null values are at most ``limit`` apart."""
    (prev_ts, prev_value), (next_ts, next_value) = _nearest_non_null(
        by, asc
    ), _nearest_non_null(by, desc)
    gap = seconds_between(prev_ts, next_ts)
    interpolated = prev_value + (next_value - prev_value) * try_divide(
        seconds_between(prev_ts, "bucket"), gap
    )
    return coalesce(
        "value",
        (
            interpolated
            if limit is None
            else when(gap <= limit.total_seconds(), interpolated)
        ),
    )


def _nearest_non_null(by: Sequence[str], sort_order) -> tuple[Column, Column]:
    # Look ahead by sorting in descending order, because an unbounded-following frame takes quadratic time.
    window = (
        Window.partitionBy(*by)
        .orderBy(sort_order("bucket"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    non_null_ts = when(col("value").isNotNull(), col("bucket"))
    return last(non_null_ts, ignorenulls=True).over(window), last(
        "value", ignorenulls=True
    ).over(window)


def count_reporting_series(
    points: DataFrame, groups: DataFrame, period: TimeRange, step: timedelta
) -> DataFrame:
    """Count the series in each of ``groups`` that reported during the step ending at each tick.

    ``absent`` is 1 if no series reported. ``only_value`` is the latest value if exactly one did.
    """
    keys = [*groups.columns, "tick"]
    bucketed = points.withColumn("tick", ceil_time("ts", step))
    latest = bucketed.groupBy(*keys, SERIES).agg(max_by("value", "ts").alias("value"))
    series_counts = latest.groupBy(*keys).agg(
        F.count("*").alias("series_count"), F.max("value").alias("value")
    )
    count = coalesce("series_count", lit(0))
    return lookup_join(
        with_time_grid(groups.distinct(), period, micros(step)),
        series_counts,
        keys,
        "left",
    ).select(
        *keys,
        count.alias("series_count"),
        when(count == 0, 1).alias("absent"),
        when(count == 1, col("value")).alias("only_value"),
    )
