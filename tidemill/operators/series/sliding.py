"""Exact rolling medians and standard deviations, and sliding-window alert reducers evaluated at regular ticks.

Points are not replicated for every window that contains them, so the cost scales with the number of points regardless
of their density or the window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tidemill.functions.columns import first_match, holds, alias_columns, stack_rows
from tidemill.functions.times import ceil_micros
from tidemill.operators.ordered import add_known
from tidemill.operators.relational import lookup_join, top_rows, union_all
from tidemill.operators.series.lanes import LANE, lookup_in_lane

_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def trailing_distribution(
    points: DataFrame, span_micros: Column | int, by: Sequence[str]
) -> DataFrame:
    """Compute ``points`` and ``valid`` counts, median and standard deviation over each row's ``(ts - span, ts]``.

    Among rows with the same timestamp, null values sort last. The time axis is split into blocks of one span, and each
    block of a series is processed in one task together with the preceding block.
    """
    ts_micros = col("_instant")
    is_copy = col("_echo")
    replicated = points.select(
        *by, "ts", "value", explode(lit([False, True])).alias("_echo")
    )
    replicated = replicated.withColumn(
        "_instant", unix_micros("ts") + is_copy.cast("long") * span_micros
    )
    blocks = replicated.withColumn(
        "_block", ts_micros - pmod(ts_micros, lit(span_micros))
    )
    order = [ts_micros, is_copy.desc(), col("value").desc()]
    is_block_start = (
        row_number().over(Window.partitionBy(*by, "_block").orderBy(*order)) == 1
    )
    ordered = blocks.withColumn("_opens", is_block_start).sortWithinPartitions(
        *by, "_block", *order
    )
    schema = f"{points.select(*by, 'ts').schema.toDDL()}, points long, valid long, median double, deviation double"
    return ordered.select(*by, "ts", "value", "_echo", "_opens").mapInArrow(
        _summarize_batches, schema
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        block_starts = np.flatnonzero(batch["_opens"])
        if len(block_starts) and (buffered or block_starts[-1]):
            yield from _compute_window_statistics(
                pa.Table.from_batches([*buffered, batch[: block_starts[-1]]])
            ).to_batches()
            buffered, batch = [], batch[block_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield from _compute_window_statistics(
            pa.Table.from_batches(buffered)
        ).to_batches()


class _PrecomputedWindowIndexer(BaseIndexer):
    """A pandas window indexer that returns precomputed ``bounds``."""

    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ):
        return self.bounds


def _compute_window_statistics(blocks: pa.Table) -> pa.Table:
    """Compute statistics for complete blocks, each with copies of the previous block's points at their expiry times."""
    is_block_start = blocks["_opens"].to_numpy()
    is_copy = blocks["_echo"].to_numpy()
    block_ids = np.cumsum(is_block_start) - 1
    copy_counts = np.cumsum(is_copy)
    block_starts = np.flatnonzero(is_block_start)[block_ids]
    time_order = np.lexsort((~is_copy, block_ids))
    values = blocks["value"].to_numpy()[time_order]
    is_original = ~is_copy[time_order]
    starts = block_starts + np.where(
        is_original,
        (copy_counts - copy_counts[block_starts] + is_copy[block_starts])[time_order],
        0,
    )
    ends = np.arange(1, len(values) + 1)
    medians = (
        pd.Series(values)
        .rolling(_PrecomputedWindowIndexer(bounds=(starts, ends)), min_periods=1)
        .median()
        .to_numpy()
    )
    valid_counts, _, squared_deviations = _range_moments(
        values, starts[is_original], (ends - starts)[is_original]
    )
    stats = {
        "points": pa.array((ends - starts)[is_original]),
        "valid": pa.array(valid_counts.astype(np.int64)),
        "median": pa.array(medians[is_original] + 0.0, mask=valid_counts == 0),
        "deviation": pa.array(
            np.sqrt(squared_deviations / valid_counts.clip(min=1)),
            mask=valid_counts == 0,
        ),
    }
    keys = blocks.filter(~is_copy).drop_columns(["value", "_echo", "_opens"])
    return pa.table([*keys.columns, *stats.values()], [*keys.column_names, *stats])


def _range_moments(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each range's count, mean and sum of squared deviations by merging segments of 1, 2, 4, ... values.

    Values are never subtracted from an accumulator, so a very large value causes no rounding error in later windows.
    """

    def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        count = left[0] + right[0]
        delta = right[1] - left[1]
        mean_shift = delta * (right[0] / count.clip(min=1))
        return np.stack(
            [
                count,
                left[1] + mean_shift,
                left[2] + right[2] + left[0] * mean_shift * delta,
            ]
        )

    segments = np.stack(
        [~np.isnan(values), np.nan_to_num(values), np.zeros(len(values))]
    )
    moments, size = np.zeros((3, len(starts))), 1
    while size <= lengths.max(initial=0):
        indices = np.flatnonzero(lengths & size)
        moments[:, indices] = merge_moments(
            moments[:, indices], segments[:, starts[indices] + lengths[indices] % size]
        )
        segments = merge_moments(segments[:, :-size], segments[:, size:])
        size = 2 * size
    return moments


def reduced_changes(
    points: DataFrame,
    keys: Sequence[str],
    is_dense: Column | bool = True,
    num_partitions: int | None = None,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Return each series' reduced ``value`` and ``value_before`` at every ``tick`` (in microseconds) where it changes.

    ``keys`` must include ``reducer``, plus ``every`` and ``span`` in microseconds. A window is ``(tick - span, tick]``.
    ``present`` and ``present_before`` indicate whether it contains points; a change in presence also emits a row.

    Points are aggregated into panes by their entry and exit ticks, and counts are running sums over those panes.
    For sums, minima and maxima, ticks are split into window-length blocks, so a point's lifetime covers a suffix of
    one block and a prefix of the next. A window then combines the points that have entered and remain until the end
    of its block with those that exit later in the block. At that stage a series has at most one row per tick, so plain
    window functions are safe. They all use one of two sort orders, so panes are sorted once in each direction.

    Panes are wider than points and usually more numerous, so points are repartitioned by series into ``num_partitions``
    before panes are built. Points matching ``is_dense`` are pre-aggregated first to reduce the shuffle for large series.

    To apply several windows to a series, pass them in ``windows``, with ``LANE`` among their keys and ``is_dense``
    matching their points. Points then carry only their series and lane keys, and are replicated after the shuffle.
    """
    tick = col("tick")
    panes = _aggregate_panes(
        _build_window_events(points, keys, lit(is_dense), num_partitions, windows), keys
    )
    panes = panes.withColumns({"block": _block_start(tick), "age": -_block_start(tick)})

    oldest_first = Window.partitionBy(*keys).orderBy("block", tick)
    counts = {
        name: F.sum(name).over(oldest_first.rowsBetween(*_THROUGH_CURRENT_ROW))
        for name in ("count", "known")
    }
    previous_latest = last("newest", ignorenulls=True).over(
        oldest_first.rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    panes = panes.withColumns({**counts, "before": previous_latest})
    second_latest = when(col("newest").isNotNull(), coalesce("runner_up", "before"))
    panes = panes.withColumn(
        "earlier",
        last(second_latest, ignorenulls=True).over(
            oldest_first.rowsBetween(*_THROUGH_CURRENT_ROW)
        ),
    )

    forward = (
        Window.partitionBy(*keys, "block")
        .orderBy(tick)
        .rowsBetween(*_THROUGH_CURRENT_ROW)
    )
    backward = (
        Window.partitionBy(*keys, "age")
        .orderBy(tick.desc())
        .rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    for side, block_window in (("entered", forward), ("leaving", backward)):
        total, peak = f"{side}_total", f"{side}_peak"
        panes = panes.withColumns(
            {
                total: F.sum(total).over(block_window),
                peak: F.max(peak).over(block_window),
            }
        )
    total = add_known(col("entered_total"), col("leaving_total"))
    reduced = panes.withColumns(
        {"total": total, "peak": greatest("entered_peak", "leaving_peak")}
    )
    reduced = reduced.select(
        *keys,
        "age",
        tick,
        holds(col("count") > 0).alias("present"),
        _reducer_result().alias("value"),
    )

    newest_first = Window.partitionBy(*keys).orderBy("age", tick.desc())
    with_previous = reduced.select(
        "*",
        lead("present", default=False).over(newest_first).alias("present_before"),
        lead("value").over(newest_first).alias("value_before"),
    )
    return with_previous.where(
        "present != present_before OR NOT value <=> value_before"
    ).drop("age")


def _block_start(tick: Column) -> Column:
    return tick - pmod(tick, ceil_micros(col("span"), col("every")))


def _entry_and_exit_ticks() -> dict[str, Column]:
    """Return the ticks at which a point ``enters`` and ``leaves`` its window."""
    ts_micros = unix_micros("ts")
    interval = col("every")
    return {
        "enters": ceil_micros(ts_micros, interval),
        "leaves": ceil_micros(ts_micros + col("span"), interval),
    }


def _signed_value() -> Column:
    """Negate the value for the ``min`` reducer, so that a minimum can be computed as a maximum."""
    return when(col("reducer") == "min", -col("value")).otherwise(col("value"))


def _build_window_events(
    points: DataFrame,
    keys: Sequence[str],
    is_dense: Column,
    num_partitions: int | None,
    windows: DataFrame | None,
) -> DataFrame:
    """Co-partition each window's pane inputs: sparse points, dense aggregates, second-latest values and medians."""

    def repartition(df: DataFrame) -> DataFrame:
        partition_keys = keys if windows is None else [LANE]
        return (
            df.repartition(num_partitions, *partition_keys)
            if num_partitions
            else df.repartition(*partition_keys)
        )

    point_keys = [key for key in keys if key in points.columns]
    preceding = (
        Window.partitionBy(*point_keys).orderBy("ts").rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    # Points with a null timestamp belong to no window. Filtering them here lets all later steps reuse one shuffle.
    points = points.where(col("ts").isNotNull())
    sparse_points = repartition(points.where(~is_dense)).withColumn(
        "previous", last("value", ignorenulls=True).over(preceding)
    )
    dense_points = points.where(is_dense)
    if windows is not None:
        series_keys = [key for key in point_keys if key != LANE]
        sparse_points = lookup_in_lane(
            sparse_points, windows.where(~is_dense).select(*keys), series_keys
        )
        dense_points = lookup_join(
            dense_points.drop(LANE), windows.where(is_dense).select(*keys), series_keys
        )
    sparse_points, dense_points = (
        df.withColumns(_entry_and_exit_ticks()).where("enters < leaves")
        for df in (sparse_points, dense_points)
    )

    summaries = union_all(
        [
            _preaggregate_dense_points(dense_points, keys),
            _second_latest_values(dense_points, keys),
            *_compute_window_medians(sparse_points, dense_points, keys),
        ]
    )
    # Both inputs have the same partitioning, which Spark preserves in the union.
    return union_all(
        [sparse_points.select(*keys, "ts", "value", "previous"), repartition(summaries)]
    )


def _preaggregate_dense_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate points by entry and exit tick, representing each group by its latest non-null value."""
    value = col("value")
    value_ts = when(value.isNotNull(), col("ts"))
    aggregates = {
        "count": F.count("*"),
        "known": F.count(value),
        "total": F.sum(value),
        "peak": F.max(_signed_value()),
    }
    aggregated = points.groupBy(*keys, "enters", "leaves").agg(
        coalesce(F.max(value_ts), F.max("ts")).alias("ts"),
        max_by(value, value_ts).alias("value"),
        struct(*alias_columns(aggregates)).alias("crowd"),
    )
    return aggregated.drop("enters", "leaves")


def _aggregate_panes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the points that enter and leave each series' window at each tick."""
    ticks = when(col("tick").isNull(), array("enters", "leaves")).otherwise(
        array("tick")
    )
    events = events.withColumns(_entry_and_exit_ticks()).withColumn(
        "tick", explode(ticks)
    )

    value = col("value")
    single_point_stats = {
        "count": lit(1),
        "known": lit(1),
        "total": value,
        "peak": _signed_value(),
    }
    count, non_null_count, total, peak = (
        coalesce(col("crowd")[name], default)
        for name, default in single_point_stats.items()
    )
    is_entry = col("tick") < col("leaves")
    sign = 2 * is_entry.cast("int") - 1
    sides = {
        "entered": is_entry & (col("enters") < _block_start(col("leaves"))),
        "leaving": ~is_entry,
    }
    value_ts = when(is_entry & value.isNotNull(), col("ts"))
    return events.groupBy(*keys, "tick").agg(
        F.sum(sign * count).alias("count"),
        F.sum(when(value.isNotNull(), sign * non_null_count)).alias("known"),
        *[
            F.sum(when(condition, total)).alias(f"{side}_total")
            for side, condition in sides.items()
        ],
        *[
            F.max(when(condition, peak)).alias(f"{side}_peak")
            for side, condition in sides.items()
        ],
        max_by(value, value_ts).alias("newest"),
        coalesce(F.max("runner_up"), max_by("previous", value_ts)).alias("runner_up"),
        F.max("median").alias("median"),
    )


def _reducer_result() -> Column:
    """Evaluate a row's ``reducer`` from the running aggregates of its window."""
    count, non_null_count, total, peak, previous = map(
        col, ("count", "known", "total", "peak", "earlier")
    )
    latest = coalesce("newest", "before")
    results = {
        "count": when(count > 0, count),
        "count_non_null": when(non_null_count > 0, non_null_count),
        "sum": total,
        "avg": try_divide(total, non_null_count),
        "min": -peak,
        "max": peak,
        "median": col("median"),
        "last": when(non_null_count > 0, latest),
        "diff": when(non_null_count > 1, latest - previous).when(
            non_null_count == 1, 0
        ),
        "percent_diff": when(
            non_null_count > 1, F.abs(try_divide(100 * (latest - previous), previous))
        ).when(non_null_count == 1, 0),
    }
    return first_match(
        (col("reducer") == name, result.cast("double"))
        for name, result in results.items()
    )


def _second_latest_values(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the second-latest value entering at each tick, for reducers that compare the last two values."""
    diff_points = points.where(col("reducer").isin("diff", "percent_diff"))
    second_latest = top_rows(
        diff_points, [*keys, "enters"], [col("value").isNull(), desc("ts")], 2
    ).where("place = 2")
    return second_latest.select(
        *keys, col("enters").alias("tick"), col("value").alias("runner_up")
    )


def _compute_window_medians(
    sparse_points: DataFrame, dense_points: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Compute medians, which cannot be derived from panes, by inserting null-valued probe rows at the ticks."""
    sparse_points, dense_points = (
        df.where(col("reducer") == "median") for df in (sparse_points, dense_points)
    )
    ticks = [timestamp_micros(name) for name in ("enters", "leaves")]
    # Sparse points are already partitioned, so they merge with their probes locally. Dense points would need a shuffle.
    rows = stack_rows(
        [
            {"ts": col("ts"), "value": col("value")},
            *({"ts": tick, "value": None} for tick in ticks),
        ]
    )
    merged = (
        sparse_points.select(*keys, rows)
        .groupBy(*keys, "ts")
        .agg(F.max("value").alias("value"))
    )
    probes = dense_points.select(*keys, explode(array(*ticks)).alias("ts")).distinct()
    for with_probes in (merged, union_all([dense_points, probes])):
        windows = trailing_distribution(with_probes, col("span"), keys)
        yield windows.select(*keys, unix_micros("ts").alias("tick"), "median").where(
            "tick % every = 0"
        )
