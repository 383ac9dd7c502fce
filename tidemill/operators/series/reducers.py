"""Reducers that aggregate each series to a single value or a row of summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    nullifzero,
    struct,
    try_divide,
    when,
)

from tidemill.functions.columns import holds, alias_columns, stack_rows
from tidemill.operators.ordered import last_non_null, previous
from tidemill.operators.relational import top_rows, union_all
from tidemill.operators.series.changes import elapsed, with_previous
from tidemill.operators.series.points import BY_SERIES, SERIES
from tidemill.operators.statistics import summarize


def _reduce_mergeable(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    base_stats = {name: name for name in ("sum", "min", "max", "count", "last")}
    return summarize(
        points,
        keys,
        {**base_stats, "avg": "mean", "count_non_null": nullifzero(F.count("value"))},
    )


def _reduce_median(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize(points, keys, {"median": "median"})


def _reduce_last_two(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    last_two = top_rows(points, keys, [col("value").isNull(), desc("ts")], 2)
    stats = summarize(
        last_two, keys, {"earlier": "first", "later": "last", "known": "count_non_null"}
    )
    prev_value = col("earlier")
    diff = col("later") - col("earlier")
    percent_diff = when(col("known") == 1, 0.0).otherwise(
        F.abs(try_divide(100 * diff, prev_value))
    )
    return stats.select(*keys, diff.alias("diff"), percent_diff.alias("percent_diff"))


# Built-in reducers, grouped by the function that computes them. Only ``count`` includes null points; the others return
# null if there are no values. ``diff`` and ``percent_diff`` compare the last two values and are 0 if there is only one.
_REDUCER_GROUPS = {
    ("avg", "sum", "min", "max", "count", "last", "count_non_null"): _reduce_mergeable,
    ("median",): _reduce_median,
    ("diff", "percent_diff"): _reduce_last_two,
}
REDUCERS = tuple(name for names in _REDUCER_GROUPS for name in names)


def reduce_series(
    points: DataFrame,
    reducers: Sequence[str] = REDUCERS,
    custom: Mapping[str, Column] | None = None,
    by: Sequence[str] = BY_SERIES,
) -> DataFrame:
    """Apply the reducers to each series, returning one row of ``reducer`` and ``value`` per series and reducer.

    ``custom`` adds user-defined aggregates over ``value`` and ``ts``. Grouped pandas UDFs are supported, but they load
    an entire series into one task, so use them only on bucketed series.
    """
    if unknown := set(reducers) - set(REDUCERS):
        raise ValueError(
            f"unknown reducers {sorted(unknown)}; choose from {', '.join(REDUCERS)}"
        )
    results = [
        (reduce_fn(points, by), requested)
        for names, reduce_fn in _REDUCER_GROUPS.items()
        if (requested := [name for name in names if name in reducers])
    ]
    results += [
        (summarize(points, by, {name: reducer}), [name])
        for name, reducer in (custom or {}).items()
    ]
    return union_all(
        df.select(
            *by,
            stack_rows(
                {"reducer": name, "value": col(name).cast("double")} for name in names
            ),
        )
        for df, names in results
    )


def legend_statistics(points: DataFrame) -> DataFrame:
    """Compute legend statistics per series and ``null_mode`` (null points kept, skipped or treated as zero).

    ``delta`` is the total counter increase. A reset contributes only if it is the final point, and the point after a
    reset contributes its full value. ``current_value`` looks back at most one point.
    """
    value = col("value")
    zero_filled = coalesce("value", lit(0.0))
    ordered = with_previous(
        points,
        known_before=last_non_null(value, inclusive=False),
        zeroed_before=previous(zero_filled),
    )
    ordered = ordered.scan(
        known_after_drop=last_non_null(value < col("known_before"), inclusive=False),
        zeroed_after_drop=previous(zero_filled < col("zeroed_before")),
    )
    non_null_stats = _legend_aggregates(
        value, col("known_before"), col("known_after_drop")
    )
    modes = {
        "keep": (
            F.count("*"),
            max_by(coalesce(value, "previous"), "ts"),
            non_null_stats,
        ),
        "skip": (
            F.count(value),
            max_by(value, when(value.isNotNull(), col("ts"))),
            non_null_stats,
        ),
        "zero": (
            F.count("*"),
            max_by(zero_filled, "ts"),
            _legend_aggregates(
                zero_filled, col("zeroed_before"), col("zeroed_after_drop")
            ),
        ),
    }
    legends = [
        struct(
            *alias_columns(
                {
                    "null_mode": lit(mode),
                    "points": count,
                    "current_value": current,
                    **stats,
                }
            )
        )
        for mode, (count, current, stats) in modes.items()
    ]
    aggregated = ordered.rows.groupBy(SERIES).agg(
        array(*legends).alias("legends"), F.min(elapsed()).alias("step_seconds")
    )
    exploded = aggregated.select(SERIES, inline("legends"), "step_seconds")
    return exploded.withColumns(
        {
            "diff": col("current_value") - col("earliest"),
            "range": col("maximum") - col("minimum"),
        }
    )


def _legend_aggregates(
    value: Column, prev: Column, after_reset: Column
) -> dict[str, Column]:
    increase = when(
        value >= prev, when(holds(after_reset), value).otherwise(value - prev)
    ).otherwise(0.0)
    final_reset_value = max_by(when(value < prev, value).otherwise(0.0), "ts")
    return {
        "total": coalesce(F.sum(value), lit(0.0)),
        "mean": avg(value),
        "minimum": F.min(value),
        "maximum": F.max(value),
        "least_positive": F.min(when(value > 0, value)),
        "earliest": min_by(value, when(value.isNotNull(), col("ts"))),
        "delta": F.sum(increase) + final_reset_value,
    }
