"""Operators across series: aggregation, alignment, arithmetic and set operations."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    try_divide,
    try_mod,
    when,
)

from tidemill.functions.columns import resolve_option, alias_columns
from tidemill.functions.numbers import COMPARISONS
from tidemill.functions.times import add_time
from tidemill.operators.ordered import group_sum, order_groups, numbered, running_sum
from tidemill.operators.relational import lookup_join, union_all, with_group_aggregates
from tidemill.operators.series.buckets import aggregate_by_time_bucket
from tidemill.operators.series.changes import rate, with_previous
from tidemill.operators.series.points import SERIES, deduplicate_by_key_and_time
from tidemill.operators.statistics import Percentile, Statistic, summarize
from tidemill.storage import materialize

ARITHMETIC = {
    "+": operator.add,
    "-": operator.sub,
    "*": operator.mul,
    "/": try_divide,
    "%": try_mod,
    "^": F.pow,
}


def combine_series(
    points_df: DataFrame,
    step: timedelta,
    statistics: Mapping[str, Statistic],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate across series per group and bucket, using each series' latest value in the bucket."""
    latest_df = materialize(
        aggregate_by_time_bucket(points_df, step, {"value": "last"}, by=[*by, SERIES])
    )
    return summarize(latest_df, [*by, "bucket"], statistics, time=SERIES)


def count_values(
    points_df: DataFrame, step: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Count series by their latest value in each group and bucket."""
    latest_df = aggregate_by_time_bucket(
        points_df, step, {"value": "last"}, by=[*by, SERIES]
    ).dropna(subset="value")
    return latest_df.groupBy(*by, "bucket", "value").agg(
        count("*").alias("series_count")
    )


def fleet_rate_percentiles(
    counters_df: DataFrame,
    by: Sequence[str],
    step: timedelta,
    percentiles: Sequence[int],
) -> DataFrame:
    """Aggregate counter rates per group and bucket into a ``total``, series count (``members``) and percentiles (``pN``)."""
    rates_df = with_previous(counters_df).rows.withColumn(
        "value", rate(non_negative=True)
    )
    percentile_stats = {
        f"p{percentile}": Percentile(percentile, interpolate=False)
        for percentile in percentiles
    }
    return combine_series(
        rates_df.dropna(subset="value"),
        step,
        {"members": "count", **percentile_stats, "total": "sum"},
        by,
    )


def stack_series(buckets_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute cumulative sums in series ID order per group and bucket, plus individual and cumulative percentages."""
    scanned = order_groups(buckets_df, [*by, "bucket"], [SERIES]).scan(
        stacked=running_sum("value"), _top=group_sum("value")
    )
    percent_cols = {
        "percent": try_divide(100 * col("value"), "_top"),
        "stacked_percent": try_divide(100 * col("stacked"), "_top"),
    }
    return scanned.rows.withColumns(percent_cols).drop("_top")


def as_percent(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each value to a percentage of its group's total at the same timestamp."""
    totals_df = with_group_aggregates(
        points_df, [*by, "ts"], F.sum("value").alias("_total")
    )
    return totals_df.withColumn("value", try_divide(100 * col("value"), "_total")).drop(
        "_total"
    )


def overlay_previous_periods(
    buckets_df: DataFrame, unit: timedelta, shifts: Sequence[int]
) -> DataFrame:
    """For each bucket and ``shift``, return the value ``shift`` units earlier and the period-over-period ``change``."""
    exploded_df = buckets_df.withColumn("shift", explode(lit(list(shifts))))
    shifted_df = exploded_df.withColumn(
        "bucket", add_time("bucket", unit, col("shift"))
    )
    current_value = F.max(when(col("shift") == 0, col("value"))).over(
        Window.partitionBy(SERIES, "bucket")
    )
    return shifted_df.withColumn("change", current_value - col("value"))


def pivot_series(
    points_df: DataFrame, by: Sequence[str], pivot_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot series to one row per group and ``ts``. ``columns`` maps output column names to values of ``pivot_col``.

    If multiple series map to the same row and column, the newest series (highest ID) takes precedence.
    """
    aggs = {
        name: max_by("value", when(col(pivot_col) == label, col(SERIES)))
        for name, label in columns.items()
    }
    return (
        points_df.filter(col(pivot_col).isin(*columns.values()))
        .groupBy(*by, "ts")
        .agg(*alias_columns(aggs))
    )


def merge_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge query results into a wide table, with each input's ``value`` in a column named after that input.

    Values with duplicate keys are all kept: the n-th value for a key, sorted by ``order_by``, gets ``row_no`` n.
    """
    source = col("_source")
    union_df = union_all(
        df.select(*keys, *order_by, "value", lit(name).alias("_source"))
        for name, df in tables.items()
    )
    aggs = {name: F.max(when(source == name, col("value"))) for name in tables}
    return (
        numbered(union_df, [*keys, "_source"], order_by, "row_no")
        .groupBy(*keys, "row_no")
        .agg(*alias_columns(aggs))
    )


def with_matching_value(
    points_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    output_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add the value from ``other_df`` as ``output_col``, using a many-to-one join on ``ts`` and the ``on`` columns."""
    return lookup_join(
        points_df,
        deduplicate_by_key_and_time(other_df, on, output_col),
        [*on, "ts"],
        how,
    )


def apply_binary_operator(
    left_df: DataFrame,
    right_df: DataFrame,
    op: str,
    on: Sequence[str],
    as_bool: bool = False,
) -> DataFrame:
    """Apply an arithmetic or comparison operator to matching points, dropping unmatched left points.

    Comparisons filter the left points, or return 1 for true and 0 for false if ``as_bool`` is set.
    """
    joined_df = with_matching_value(left_df, right_df, on, "_right")
    operands = (col("value"), col("_right"))
    result = resolve_option(ARITHMETIC | COMPARISONS, op, "operation")(*operands)
    if op in COMPARISONS and not as_bool:
        return joined_df.filter(result).drop("_right")
    return joined_df.withColumn("value", result.cast("double")).drop("_right")


def weighted_average(df: DataFrame, step: timedelta, by: Sequence[str]) -> DataFrame:
    """Compute the mean of ``value`` weighted by ``weight`` per group and bucket, ignoring rows missing either."""
    statistics = {
        "pairs": "count",
        "weight": F.sum("weight"),
        "weighted_mean": try_divide(
            F.sum(col("value") * col("weight")), F.sum("weight")
        ),
    }
    return aggregate_by_time_bucket(
        df.dropna(subset=["value", "weight"]), step, statistics, by
    )


def apply_set_operation(
    left_df: DataFrame, right_df: DataFrame, operation: str, on: Sequence[str] = ()
) -> DataFrame:
    """Return the intersection (``and``), union (``or``) or difference (``unless``) of points keyed by ``on`` and ``ts``.

    ``fallback`` returns the left side, or the right side if the left is empty.
    """
    join_keys = [*on, "ts"]
    operations = {
        "and": lambda: lookup_join(
            left_df, right_df.select(*join_keys).distinct(), join_keys, "left_semi"
        ),
        "unless": lambda: lookup_join(
            left_df, right_df.select(*join_keys).distinct(), join_keys, "left_anti"
        ),
        "or": lambda: left_df.unionByName(
            apply_set_operation(right_df, left_df, "unless", on)
        ),
        "fallback": lambda: left_df.unionByName(right_df.filter(~left_df.exists())),
    }
    return resolve_option(operations, operation, "set operation")()
