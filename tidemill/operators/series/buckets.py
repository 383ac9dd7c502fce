"""Fixed-interval time buckets: aggregation, integration, downsampling and storage tier rollups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from tidemill.functions.columns import resolve_option, first_match
from tidemill.functions.times import (
    EPOCH,
    MILLISECOND,
    SECOND,
    TimeRange,
    add_time,
    auto_step,
    floor_time,
    seconds_between,
)
from tidemill.operators.ordered import order_groups, previous
from tidemill.operators.relational import lookup_join
from tidemill.operators.series.points import BY_SERIES, SERIES
from tidemill.operators.statistics import MERGEABLE_AGGREGATES, Statistic, summarize


def aggregate_by_time_bucket(
    points_df: DataFrame,
    step: timedelta,
    statistics: Mapping[str, Statistic],
    by: Sequence[str] = BY_SERIES,
    origin: datetime = EPOCH,
    nearest: bool = False,
) -> DataFrame:
    """Compute statistics per group and ``bucket``. Timestamps are floored to the step, or rounded if ``nearest`` is set."""
    bucket = floor_time(add_time("ts", step / 2) if nearest else "ts", step, origin)
    return summarize(
        points_df.withColumn("bucket", bucket), [*by, "bucket"], statistics
    )


def downsample(
    points_df: DataFrame,
    period: TimeRange,
    statistics: Mapping[str, Statistic],
    max_points: int = 1500,
    min_step: timedelta = MILLISECOND,
) -> DataFrame:
    """Downsample each series to about ``max_points`` buckets over ``period``, recording the step in ``step_seconds``."""
    step = auto_step(period, max_points, min_step)
    buckets_df = aggregate_by_time_bucket(
        points_df.filter(period.contains("ts")), step, statistics
    )
    return buckets_df.withColumn("step_seconds", lit(step.total_seconds()))


def integrate_rates(
    points_df: DataFrame,
    step: timedelta,
    origin: datetime = EPOCH,
    unit: timedelta = SECOND,
) -> DataFrame:
    """Integrate rates, expressed per ``unit`` of time, over each bucket.

    ``area`` applies the trapezoidal rule to consecutive points within a bucket. ``hits`` treats each value as constant
    until the next point or the end of the bucket, excluding the last point of a series. ``total`` sums the raw values.
    """
    ordered_groups = order_groups(points_df, BY_SERIES, ["ts"]).scan(
        next_ts=previous("ts", backward=True),
        next_value=previous("value", backward=True),
    )
    value = col("value")
    bucket_end = add_time(floor_time("ts", step, origin), step)
    duration = (
        seconds_between("ts", least("next_ts", bucket_end)) / unit.total_seconds()
    )
    statistics = {
        "total": "sum",
        "area": F.sum(
            when(
                col("next_ts") < bucket_end, (value + col("next_value")) / 2 * duration
            ).otherwise(0.0)
        ),
        "hits": F.sum(
            when(col("next_ts").isNotNull(), value * duration).otherwise(0.0)
        ),
    }
    return aggregate_by_time_bucket(
        ordered_groups.rows, step, statistics, origin=origin
    )


@dataclass(frozen=True)
class RollupRule:
    """The rollup method and minimum fraction of non-null inputs per bucket for series names matching ``pattern``."""

    pattern: str
    method: str
    required_share: float


ROLLUP_METHODS = {
    "average": "mean",
    "sum": "sum",
    "min": "min",
    "max": "max",
    "last": "last",
}

# Standard rules for timer and counter metrics. The first rule that matches the series name applies.
DEFAULT_ROLLUP_RULES = (
    RollupRule(r"\.lower\z", "min", 0.1),
    RollupRule(r"\.upper(_[0-9]+)?\z", "max", 0.1),
    RollupRule(r"\.sum\z", "sum", 0.0),
    RollupRule(r"\.count\z", "sum", 0.0),
    RollupRule(r"\Astats_counts", "sum", 0.0),
    RollupRule("", "average", 0.3),
)


def build_base_tier(
    points_df: DataFrame,
    series_df: DataFrame,
    step: timedelta,
    rules: Sequence[RollupRule],
) -> DataFrame:
    """Build the first storage tier: the latest value per series and bucket, joined with the series' rollup rule."""
    for rule in rules:
        resolve_option(ROLLUP_METHODS, rule.method, "roll-up method")
    matches = [(col("name").rlike(rule.pattern), rule) for rule in rules]
    rules_df = series_df.select(
        SERIES,
        first_match((match, rule.method) for match, rule in matches).alias("method"),
        first_match(
            (match, float(rule.required_share)) for match, rule in matches
        ).alias("required_share"),
    )
    buckets_df = aggregate_by_time_bucket(
        points_df, step, {"value": "last"}
    ).withColumn("filled", lit(1))
    return lookup_join(buckets_df, rules_df.dropna(), BY_SERIES)


def roll_up_tier(
    tier_df: DataFrame, tier_step: timedelta, step: timedelta
) -> DataFrame:
    """Roll up a tier to a coarser step. Buckets with too few non-null inputs (``filled``) are kept with a null value."""
    if step % tier_step:
        raise ValueError("each tier's step must be a multiple of the one before")
    non_null_df = tier_df.filter(col("value").isNotNull()).withColumnRenamed(
        "bucket", "ts"
    )
    rollup_value = first_match(
        (
            col("method") == method,
            MERGEABLE_AGGREGATES[statistic](col("value"), col("ts")),
        )
        for method, statistic in ROLLUP_METHODS.items()
    )
    has_enough_inputs = count("*") / (step // tier_step) >= col("required_share")
    statistics = {
        "value": when(has_enough_inputs, rollup_value),
        "filled": count("*").cast("int"),
    }
    return aggregate_by_time_bucket(
        non_null_df, step, statistics, by=[SERIES, "method", "required_share"]
    )
