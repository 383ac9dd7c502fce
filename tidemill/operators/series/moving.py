"""Moving windows at every point: over the last few points, or over a span of time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tidemill.functions.columns import add_up, resolve_option
from tidemill.functions.times import add_time, floor_time
from tidemill.operators.ordered import (
    OrderedGroups,
    add_known,
    order_groups,
    running_max,
    running_min,
    running_sum,
)
from tidemill.operators.series.points import BY_SERIES
from tidemill.operators.statistics import MEDIAN


@dataclass(frozen=True)
class Frame:
    """The last ``size`` points of a series, as seen from the newest of them. Statistics cover its non-null values."""

    window: WindowSpec
    size: int

    def mean(self) -> Column:
        return self._over(avg("value"))

    def total(self) -> Column:
        return self._over(F.sum("value"))

    def minimum(self) -> Column:
        return self._over(F.min("value"))

    def maximum(self) -> Column:
        return self._over(F.max("value"))

    def median(self) -> Column:
        known = self._over(count("value"))
        nulls_first = sort_array(array(*self._values()))
        return MEDIAN.of(
            known,
            lambda index: get(nulls_first, (self.size - known + index).cast("int")),
        )

    def deviation(self, required_share: float = 1.0) -> Column:
        """The population standard deviation; null unless ``required_share`` of the values are non-null."""
        return when(
            self._over(count("value")) / self.size >= required_share,
            self._over(stddev_pop("value")),
        )

    def weighted_mean(self) -> Column:
        """The mean with weights rising from 1 for the oldest place; null values and their weights are left out."""
        placed = list(enumerate(self._values(), 1))
        total = add_up(coalesce(value * weight, lit(0.0)) for weight, value in placed)
        return try_divide(
            total,
            add_up(value.isNotNull().cast("int") * weight for weight, value in placed),
        )

    def smoothed(self, alpha: float, beta: float = 0.0) -> Column:
        """The level after smoothing the frame exponentially; a positive ``beta`` adds Holt's trend term."""
        start = struct(lit(None).cast("double").alias("level"), lit(0.0).alias("trend"))

        def step(state: Column, value: Column) -> Column:
            level = alpha * value + (1 - alpha) * (state["level"] + state["trend"])
            trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
            return struct(
                coalesce(level, value).alias("level"),
                coalesce(trend, lit(0.0)).alias("trend"),
            )

        return F.aggregate(self._over(collect_list("value")), start, step)["level"]

    def oldest(self) -> Column:
        """The series delayed by one point less than the frame's size."""
        return self._values()[0]

    def is_full(self) -> Column:
        return self._over(count("*")) == self.size

    def _over(self, aggregate: Column) -> Column:
        return aggregate.over(self.window.rowsBetween(1 - self.size, 0))

    def _values(self) -> list[Column]:
        return [
            lag("value", back).over(self.window) for back in reversed(range(self.size))
        ]


def with_moving_statistics(
    points: DataFrame | OrderedGroups,
    size: int,
    statistics: Mapping[str, Callable[[Frame], Column]],
) -> OrderedGroups:
    """Add statistics of each point's frame, such as ``Frame.median``. They are null until the frame is full.

    Points that an earlier step has put in order are not sorted again.
    """

    def columns(window: WindowSpec) -> dict[str, Column]:
        frame = Frame(window, size)
        return {
            name: when(frame.is_full(), statistic(frame))
            for name, statistic in statistics.items()
        }

    series = (
        points
        if isinstance(points, OrderedGroups)
        else order_groups(points, BY_SERIES, ["ts"])
    )
    return series.look_back(size - 1, "value", columns)


def with_trailing_statistics(
    points: DataFrame,
    span: timedelta,
    statistics: Mapping[str, str],
    by: Sequence[str] = BY_SERIES,
    ties: Sequence[str] = (),
) -> OrderedGroups:
    """Add the ``count``, ``sum``, ``mean``, ``min`` or ``max`` of the non-null values in ``(ts - span, ts]``.

    A sliding range frame is aggregated afresh for every row, which is quadratic for a dense series. Instead, time is
    cut into blocks of one span. A window is then the part of its own block up to ``ts`` plus the rest of the block
    before. Each point is echoed one span later, so that both parts are running aggregates within one block.

    If rows can share a time, ``ties`` names columns that order them. A row without a value comes after all others.
    """
    echo = col("_echo")
    doubled = points.withColumn("_echo", explode(lit([False, True])))
    doubled = doubled.withColumn("ts", add_time("ts", span, echo.cast("int")))
    payload = {
        name: when(~echo, col(name))
        for name in points.columns
        if name not in (*by, "ts", "value")
    }
    blocks = doubled.withColumns({**payload, "_block": floor_time("ts", span)})

    value = col("value")
    parts = {
        "count": (running_sum, add_known, value.isNotNull().cast("int")),
        "sum": (running_sum, add_known, value),
        "min": (running_min, least, value),
        "max": (running_max, greatest, value),
    }
    needed = {
        part
        for kind in statistics.values()
        for part in (("sum", "count") if kind == "mean" else (kind,))
    }
    scans, whole = {}, {}
    for part in sorted(needed):
        scan, merge, term = resolve_option(parts, part, "trailing statistic")
        scans[f"_own_{part}"] = scan(when(~echo, term))
        scans[f"_rest_{part}"] = scan(when(echo, term), backward=True)
        whole[part] = merge(col(f"_own_{part}"), col(f"_rest_{part}"))
    results = {
        name: (
            try_divide(whole["sum"], whole["count"]) if kind == "mean" else whole[kind]
        )
        for name, kind in statistics.items()
    }
    scanned = order_groups(
        blocks, [*by, "_block"], ["ts", echo.desc(), value.isNull(), *ties]
    ).scan(**scans)
    finished = (
        scanned.sliced.filter(~echo)
        .withColumns(results)
        .drop("_echo", "_block", *scans)
    )
    return replace(scanned, sliced=finished, keys=tuple(by))
