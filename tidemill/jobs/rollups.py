"""Jobs that downsample fine-grained data into rollup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tidemill.functions.times import utc_date
from tidemill.operators.series.buckets import (
    DEFAULT_ROLLUP_RULES,
    RollupRule,
    roll_up_tier,
    build_base_tier,
    aggregate_by_time_bucket,
)
from tidemill.sources.warehouse import Table


def write_retention_tiers(
    points: DataFrame,
    series: DataFrame,
    path: str,
    steps: Sequence[timedelta],
    rules: Sequence[RollupRule] = DEFAULT_ROLLUP_RULES,
    write_mode: str = "only_if_empty",
) -> dict[timedelta, DataFrame]:
    """Write one table per step, each rolled up from the previous stored tier. Return the tables keyed by step."""
    tiers: dict[timedelta, DataFrame] = {}
    for prev_step, step in zip([None, *steps], steps):
        tier = (
            build_base_tier(points, series, step, rules)
            if prev_step is None
            else roll_up_tier(tiers[prev_step], prev_step, step)
        )
        table = Table(points.sparkSession, f"{path}/tier_{step.total_seconds():g}")
        table.save(tier, write_mode)
        tiers[step] = table.read()
    return tiers


def load_rollup(
    events: DataFrame,
    path: str,
    granularity: timedelta,
    dimensions: Sequence[str],
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate events by time bucket and dimensions into daily partitions, and return the full stored table.

    ``events`` must cover complete days: each affected partition is overwritten, and the others are left unchanged.
    """
    rollup = aggregate_by_time_bucket(
        events, granularity, {"row_count": count("*"), **(metrics or {})}, by=dimensions
    )
    metric_cols = ["row_count", *(metrics or {})]
    table = Table(events.sparkSession, path, ["segment"])
    table.replace_partitions(
        rollup.select(
            "bucket", *dimensions, utc_date("bucket").alias("segment"), *metric_cols
        )
    )
    return table.read()
