"""Exact statistics per group, including percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    mode,
    product,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    var_pop,
    when,
)

from tidemill.functions.columns import resolve_option, alias_columns
from tidemill.operators.ordered import group_sum, order_groups, running_sum
from tidemill.operators.relational import lookup_join

MAX_GROUP_ROWS_SETTING = "spark.tidemill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
MAX_BROADCAST_GROUPS = 100_000


def zero_if_constant(value: Column, aggregate: Column) -> Column:
    """Force a dispersion aggregate to exactly 0 when all values are equal.

    Merging partial means can otherwise leave a small floating-point error.
    """
    return when(aggregate.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        aggregate
    )


# Statistics that support partial aggregation with constant-size state, as functions of the value and time columns.
MERGEABLE_AGGREGATES: dict[str, Callable[[Column, Column], Column]] = {
    "count": lambda value, ts: count("*"),
    "count_non_null": lambda value, ts: count(value),
    "sum": lambda value, ts: F.sum(value),
    "mean": lambda value, ts: avg(value),
    "min": lambda value, ts: F.min(value),
    "max": lambda value, ts: F.max(value),
    "spread": lambda value, ts: F.max(value) - F.min(value),
    "product": lambda value, ts: product(value),
    "variance": lambda value, ts: zero_if_constant(value, var_pop(value)),
    "deviation": lambda value, ts: zero_if_constant(value, stddev_pop(value)),
    "sample_deviation": lambda value, ts: zero_if_constant(value, stddev_samp(value)),
    "first": lambda value, ts: min_by(value, when(value.isNotNull(), ts)),
    "last": lambda value, ts: max_by(value, when(value.isNotNull(), ts)),
}


@dataclass(frozen=True)
class Percentile:
    """An exact percentile, using linear interpolation at index ``p(n-1)/100`` or the nearest rank ``ceil(pn/100)``."""

    percent: float
    interpolate: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("a percentile lies between 0 and 100")

    def of(self, size: Column, value_at: Callable[[Column], Column]) -> Column:
        """Compute the percentile of ``size`` sorted values. ``value_at`` returns the value at a zero-based index."""
        if not self.interpolate:
            return value_at(
                greatest(ceil(size * float(self.percent) / 100) - 1, lit(0))
            )
        position = (size - 1) * float(self.percent) / 100
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    def of_sorted(self, values: Column) -> Column:
        """Compute the percentile of a sorted array that contains no nulls."""
        return self.of(array_size(values), lambda index: get(values, index.cast("int")))


MEDIAN = Percentile(50)
Statistic = str | Percentile | Column


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Mapping[str, Statistic],
    value: str = "value",
    time: str = "ts",
) -> DataFrame:
    """Return one row per group with the named statistics of ``value``. All except ``count`` ignore nulls.

    A statistic is a key of ``MERGEABLE_AGGREGATES``, a custom aggregate column, a ``Percentile``, or one of
    ``median``, ``mode`` (the smallest value on a tie) and ``distinct``. The last four need all of a group's values, so
    group sizes are computed first: groups of at most ``spark.tidemill.maxGroupRows`` rows are sorted in memory, and
    larger groups are ranked across multiple tasks. Both paths give the same exact result.
    """
    mergeable_aggs, rank_stats = _split_statistics_by_kind(
        statistics, col(value), col(time)
    )
    if not rank_stats:
        return df.groupBy(*keys).agg(*alias_columns(mergeable_aggs))
    if not keys:
        return summarize(
            df.withColumn("_all", lit(0)), ["_all"], statistics, value, time
        ).drop("_all")

    small_groups_df, large_groups_df = split_by_group_size(df, keys)
    result_df = _summarize_small_groups(
        small_groups_df, keys, mergeable_aggs, rank_stats, value
    )
    if large_groups_df is not None:
        aggregated_df = (
            large_groups_df.groupBy(*keys)
            .agg(count("*").alias("_rows"), *alias_columns(mergeable_aggs))
            .drop("_rows")
        )
        large_stats_df = lookup_join(
            aggregated_df,
            _compute_large_group_percentiles(large_groups_df, keys, rank_stats, value),
            keys,
            "left",
        )
        result_df = result_df.unionByName(
            large_stats_df.fillna(
                0,
                [
                    name
                    for name, statistic in rank_stats.items()
                    if statistic == "distinct"
                ],
            )
        )
    return result_df.select(*keys, *statistics)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task's memory and oversized groups (``None`` if there are none)."""
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    group_sizes_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    large_keys_df = group_sizes_df.filter(col("_rows") > max_group_rows).drop("_rows")
    collected_keys = large_keys_df.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
    if len(collected_keys) == 0:
        return df, None
    if len(collected_keys) <= MAX_BROADCAST_GROUPS:
        large_keys_df = broadcast(
            df.sparkSession.createDataFrame(collected_keys, large_keys_df.schema)
        )
    return lookup_join(df, large_keys_df, keys, "left_anti"), lookup_join(
        df, large_keys_df, keys, "left_semi"
    )


def _split_statistics_by_kind(
    statistics: Mapping[str, Statistic], value: Column, time: Column
) -> tuple[dict, dict]:
    mergeable_aggs, rank_stats = {}, {}
    for name, statistic in statistics.items():
        if isinstance(statistic, Column):
            mergeable_aggs[name] = statistic
        elif statistic == "median":
            rank_stats[name] = MEDIAN
        elif isinstance(statistic, Percentile) or statistic in ("mode", "distinct"):
            rank_stats[name] = statistic
        else:
            mergeable_aggs[name] = resolve_option(
                MERGEABLE_AGGREGATES, statistic, "statistic"
            )(value, time)
    return mergeable_aggs, rank_stats


def _summarize_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    mergeable_aggs: dict,
    rank_stats: dict,
    value: str,
) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, matching how groupBy treats keys.
    normalized_value = col(value) + 0.0
    mode_aggs = {
        name: mode(normalized_value, deterministic=True)
        for name, statistic in rank_stats.items()
        if statistic == "mode"
    }
    aggregated_df = df.groupBy(*keys).agg(
        sort_array(collect_list(normalized_value)).alias("_values"),
        *alias_columns(mergeable_aggs | mode_aggs),
    )
    values = col("_values")
    stat_exprs = {
        name: (
            array_size(array_distinct(values)).cast("long")
            if statistic == "distinct"
            else statistic.of_sorted(values)
        )
        for name, statistic in rank_stats.items()
        if name not in mode_aggs
    }
    return aggregated_df.withColumns(stat_exprs).drop("_values")


def _compute_large_group_percentiles(
    df: DataFrame, keys: Sequence[str], rank_stats: dict, value: str
) -> DataFrame:
    value_counts_df = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
    )
    ranked_df = (
        order_groups(value_counts_df, keys, [value])
        .scan(_through=running_sum("_copies"), _size=group_sum("_copies"))
        .rows
    )

    def build_aggregate(statistic: Statistic) -> Column:
        if statistic == "mode":
            return min_by(value, struct(-col("_copies"), value))
        if statistic == "distinct":
            return count("*")
        return statistic.of(
            col("_size"), lambda index: F.min(when(col("_through") > index, col(value)))
        )

    stat_exprs = {
        name: build_aggregate(statistic) for name, statistic in rank_stats.items()
    }
    return (
        ranked_df.groupBy(*keys, "_size").agg(*alias_columns(stat_exprs)).drop("_size")
    )
