"""Filter and rank series, or mask individual points, based on their values.

Functions that select series return a DataFrame of ``series_id``. Pass it to ``filter_by_series`` to get their points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    regexp_replace,
    try_divide,
    when,
)

from tidemill.functions.columns import ColumnOrName, resolve_option, column, stack_rows
from tidemill.functions.numbers import COMPARISONS, round_significant
from tidemill.operators.ordered import numbered
from tidemill.operators.relational import lookup_join, top_rows
from tidemill.operators.series.buckets import aggregate_by_time_bucket
from tidemill.operators.series.points import BY_SERIES, SERIES
from tidemill.operators.statistics import Percentile, Statistic, summarize
from tidemill.storage import materialize

RANKING_DIGITS = 9


def filter_series_by_statistic(
    points: DataFrame, statistic: Statistic, comparison: str, threshold: float
) -> DataFrame:
    """Return the series whose ``statistic`` satisfies ``comparison`` against ``threshold``."""
    condition = resolve_option(COMPARISONS, comparison, "comparison")(
        col("figure"), threshold
    )
    return (
        summarize(points, BY_SERIES, {"figure": statistic})
        .filter(condition)
        .select(SERIES)
    )


def non_empty_series(points: DataFrame, zeros_are_empty: bool = False) -> DataFrame:
    """Return the series with at least one non-null value, which must be non-zero if ``zeros_are_empty`` is set."""
    return filter_series_by_statistic(
        points,
        count_if(col("value") != 0) if zeros_are_empty else "count_non_null",
        ">",
        0,
    )


def find_related_series(
    series: DataFrame, selected: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    """Replace ``pattern`` in the matching ``selected`` series names and return the series with the resulting names."""
    matched = series.join(selected, SERIES, "left_semi").filter(
        col("name").rlike(pattern)
    )
    target_names = matched.select(
        regexp_replace("name", pattern, replacement).alias("name")
    ).distinct()
    return lookup_join(series, target_names, ["name"], "left_semi").select(SERIES)


def top_series(
    points: DataFrame,
    series: DataFrame,
    n: int,
    highest: Mapping[str, Statistic] | None = None,
    lowest: Mapping[str, Statistic] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` series per group and named ``ranking``, with the ranked statistic in ``figure``.

    Ties are broken by name, then id. ``by`` lists grouping columns from ``series``.
    """
    highest, lowest = highest or {}, lowest or {}
    stats = summarize(points, BY_SERIES, {**highest, **lowest}).join(series, SERIES)
    entries = stack_rows(
        {
            "ranking": name,
            "figure": round_significant(col(name).cast("double"), RANKING_DIGITS),
            "_sign": sign,
        }
        for sign, names in ((-1, highest), (1, lowest))
        for name in names
    )
    order_by = [(col("figure") * col("_sign") + 0.0).asc_nulls_last(), "name", SERIES]
    return top_rows(
        stats.select(*by, SERIES, "name", entries), [*by, "ranking"], order_by, n
    ).drop("_sign")


def sort_series(
    points: DataFrame, series: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each series' position in the legend as ``place``.

    ``order_by`` can reference the columns of ``series`` and the ``minimum``, ``maximum`` and ``total`` aggregates.
    The aggregates are null for a series with no values, and Spark sorts nulls as lowest.
    """
    total = round_significant(F.sum("value"), RANKING_DIGITS)
    stats = summarize(
        points, BY_SERIES, {"minimum": "min", "maximum": "max", "total": total}
    )
    return numbered(
        series.join(stats, SERIES, "left"), [], [*order_by, SERIES], "place"
    )


def limit_series(series: DataFrame, n: int | None, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` series per group (all if None) by name and id, with their rank in ``series_place``."""
    return _rank_and_limit(series, by, ["name", SERIES], n, "series_place")


def limit_points(points: DataFrame, n: int | None, newest: bool = False) -> DataFrame:
    """Return the oldest or ``newest`` ``n`` points per series (all if None), with their rank in ``point_place``."""
    return _rank_and_limit(
        points, BY_SERIES, [desc("ts") if newest else "ts"], n, "point_place"
    )


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, n: int | None, rank_col: str
) -> DataFrame:
    return (
        numbered(df, keys, order_by, rank_col)
        if n is None
        else top_rows(df, keys, order_by, n, rank_col)
    )


def find_outlier_series(
    points: DataFrame, percent: float, step: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each series with its group's percentile range, from ``100 - percent`` to ``percent``.

    ``mean_outside`` flags series whose mean is an outlier among the group's means. ``buckets`` counts a series' time
    buckets, and ``buckets_outside`` counts those where its maximum is an outlier among the group's maxima.
    """
    keys = [*by, SERIES]
    buckets = materialize(
        aggregate_by_time_bucket(
            points,
            step,
            {"value": "max", "total": "sum", "points": "count_non_null"},
            keys,
        )
    )
    mean = F.round(try_divide(F.sum("total"), F.sum("points")), 6)
    means = _with_outlier_flag(
        buckets.groupBy(*keys).agg(mean.alias("value")), by, percent
    )
    maxima = _with_outlier_flag(buckets, [*by, "bucket"], percent)
    counts = maxima.groupBy(SERIES).agg(
        count("*").alias("buckets"), count_if("outside").alias("buckets_outside")
    )
    return means.withColumnsRenamed({"value": "mean", "outside": "mean_outside"}).join(
        counts, SERIES
    )


def _with_outlier_flag(
    df: DataFrame, group_keys: Sequence[str], percent: float
) -> DataFrame:
    low, high = sorted((100 - percent, percent))
    bounds = summarize(
        df, group_keys, {"_low": Percentile(low), "_high": Percentile(high)}
    )
    is_outlier = ~col("value").between(col("_low"), col("_high"))
    return (
        lookup_join(df, bounds, group_keys)
        .withColumn("outside", is_outlier)
        .drop("_low", "_high")
    )


def with_baselines(points: DataFrame, statistics: Mapping[str, Statistic]) -> DataFrame:
    """Join series-level statistics onto each point as constant baselines."""
    return lookup_join(points, summarize(points, BY_SERIES, statistics), BY_SERIES)


def mask_out_of_range(
    low: ColumnOrName | float | None = None, high: ColumnOrName | float | None = None
) -> Column:
    """Replace values below ``low`` or above ``high`` with null. Bounds can be numbers or columns such as baselines."""
    value = col("value")
    low, high = (value if bound is None else column(bound) for bound in (low, high))
    return when(value.between(low, high), value)
