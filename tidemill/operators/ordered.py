"""Skew-resistant window functions: lags, running totals and row numbers over groups of any size.

A standard window sends an entire group to one task. Here, rows are range-partitioned by group and sort keys, so a large
group spans several consecutive, evenly sized partitions (*slices*). The window is evaluated within each slice, then
merged with partial aggregates from the group's other slices. Only groups that cross a slice boundary need these, so
there are fewer than two such rows per slice regardless of data size, and they can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tidemill.functions.columns import ColumnOrName, column
from tidemill.operators.relational import lookup_join, top_rows
from tidemill.storage import materialize

SLICE = "_slice"
POSITION = "_position"
_GLOBAL_GROUP = "_only_group"

_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps that can be evaluated per slice.

    ``summary`` takes the row position column and computes a group's partial aggregate for one slice. ``carry`` combines
    these, using a window over the group's slices, into the carry-over value each slice needs from the others.
    ``result`` computes a row's output from a window over its slice and the carry-over value, which is null for
    single-slice groups.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[WindowSpec, Column], Column]
    backward: bool = False


def _running_scan(
    agg_func, merge_func, value: ColumnOrName, frame: tuple[int, int], backward: bool
) -> Scan:
    return Scan(
        summary=lambda _: agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_BEFORE_CURRENT_ROW)
        ),
        result=lambda window, carry: merge_func(
            carry, agg_func(value).over(window.rowsBetween(*frame))
        ),
        backward=backward,
    )


def add_known(left: Column, right: Column) -> Column:
    """Add two partial sums, ignoring nulls. The result is null only if both are null."""
    return coalesce(left + right, right, left)


def running_sum(
    value: ColumnOrName, inclusive: bool = True, backward: bool = False
) -> Scan:
    """Compute the cumulative sum within each group, in reverse order if ``backward`` is set."""
    return _running_scan(
        F.sum,
        add_known,
        value,
        _THROUGH_CURRENT_ROW if inclusive else _BEFORE_CURRENT_ROW,
        backward,
    )


def running_min(value: ColumnOrName, backward: bool = False) -> Scan:
    """Compute the cumulative minimum within each group, in reverse order if ``backward`` is set."""
    return _running_scan(F.min, least, value, _THROUGH_CURRENT_ROW, backward)


def running_max(value: ColumnOrName, backward: bool = False) -> Scan:
    """Compute the cumulative maximum within each group, in reverse order if ``backward`` is set."""
    return _running_scan(F.max, greatest, value, _THROUGH_CURRENT_ROW, backward)


def row_number() -> Scan:
    """Compute the 1-based row number within each group, as a long."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> Scan:
    """Compute the group total for each row."""
    return Scan(
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        result=lambda window, carry: coalesce(
            carry, F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def previous(value: ColumnOrName, backward: bool = False) -> Scan:
    """Get the previous row's value (lag), or the next row's value (lead) if ``backward`` is set."""

    def lag_with_carry(window: WindowSpec, carry: Column) -> Column:
        return when(F.row_number().over(window) > 1, lag(value).over(window)).otherwise(
            carry
        )

    return Scan(
        summary=lambda position: max_by(value, position),
        carry=lambda summary, window: lag(summary).over(window),
        result=lag_with_carry,
        backward=backward,
    )


def last_non_null(
    value: ColumnOrName, inclusive: bool = True, backward: bool = False
) -> Scan:
    """Get the last non-null value (forward fill), or the next one (backward fill) if ``backward`` is set."""
    frame = _THROUGH_CURRENT_ROW if inclusive else _BEFORE_CURRENT_ROW
    last_value = last(value, ignorenulls=True)
    return Scan(
        summary=lambda position: max_by(
            value, when(column(value).isNotNull(), position)
        ),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            window.rowsBetween(*_BEFORE_CURRENT_ROW)
        ),
        result=lambda window, carry: coalesce(
            last_value.over(window.rowsBetween(*frame)), carry
        ),
        backward=backward,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into slices by ``order_groups``. Chained scans share the slices and one window shuffle.

    ``cut`` is false when Spark put all the data in a single slice, in which case no partial aggregates are needed.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    cut: bool

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal helper columns."""
        return self.sliced.drop(SLICE, POSITION, _GLOBAL_GROUP)

    def subdivided(self, **keys: Column) -> OrderedGroups:
        """Add grouping keys while preserving the existing sort order."""
        return replace(
            self, sliced=self.sliced.withColumns(keys), keys=(*self.keys, *keys)
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        carry_scans = {f"_carry_{name}": scan for name, scan in scans.items()}
        if self.cut:
            df = lookup_join(
                self.sliced,
                broadcast(self._carries(carry_scans)),
                [*self.keys, SLICE],
                "left",
            )
        else:
            df = self.sliced.withColumns(dict.fromkeys(carry_scans, lit(None)))
        result_cols = {
            name: scan.result(self._within_slice(scan.backward), col(carry_col))
            for name, (carry_col, scan) in zip(scans, carry_scans.items())
        }
        return replace(self, sliced=df.withColumns(result_cols).drop(*carry_scans))

    def look_back(
        self,
        n: int,
        input_col: str,
        build_cols: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> OrderedGroups:
        """Add the window expressions from ``build_cols``, which may read up to ``n`` preceding rows of ``input_col``.

        Each slice is padded with copies of the group's ``n`` preceding values. These overlap rows are then dropped.
        """
        df = self.sliced.withColumn("_copy", lit(False))
        if self.cut:
            df = df.unionByName(
                self._preceding(n, input_col).withColumn("_copy", lit(True)),
                allowMissingColumns=True,
            )
        return replace(
            self,
            sliced=df.withColumns(build_cols(self._within_slice()))
            .filter("NOT _copy")
            .drop("_copy"),
        )

    def _carries(self, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute one row of carry-over values per group and slice, for groups that span multiple slices."""
        position = col(POSITION)
        summary_df = self.sliced.groupBy(*self.keys, SLICE).agg(
            *[
                scan.summary(-position if scan.backward else position).alias(name)
                for name, scan in scans.items()
            ]
        )
        carry_cols = {
            name: scan.carry(col(name), self._across_slices(scan.backward))
            for name, scan in scans.items()
        }
        slice_count = count("*").over(
            self._across_slices().rowsBetween(*_UNBOUNDED_FRAME)
        )
        return (
            summary_df.withColumns({**carry_cols, "_slices": slice_count})
            .filter("_slices > 1")
            .drop("_slices")
        )

    def _preceding(self, n: int, value: str) -> DataFrame:
        """Return the group's ``n`` preceding rows for each slice that continues a group."""
        tail_df = top_rows(
            self.sliced, [*self.keys, SLICE], [desc(POSITION)], n, "_from_end"
        )
        summary_df = tail_df.groupBy(*self.keys, SLICE).agg(
            collect_list(struct(POSITION, value)).alias("_tail")
        )
        prior_rows = flatten(
            collect_list("_tail").over(
                self._across_slices().rowsBetween(-max(n, 1), -1)
            )
        )
        preceding_df = summary_df.withColumn(
            "_tail", F.slice(sort_array(prior_rows, asc=False), 1, n)
        )
        return preceding_df.select(*self.keys, SLICE, inline("_tail"))

    def _within_slice(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(
            desc(POSITION) if backward else POSITION
        )

    def _across_slices(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            desc(SLICE) if backward else SLICE
        )


def order_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> OrderedGroups:
    """Sort the rows within each group. If ``keys`` is empty, all rows form a single group.

    Range partition boundaries are sampled, so the slices are materialized to keep them consistent across downstream
    reads and task retries.
    """
    sorted_df = df.orderBy(*keys, *order_by).withColumns(
        {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
    )
    if not keys:
        sorted_df = sorted_df.withColumn(_GLOBAL_GROUP, lit(0))
        keys = [_GLOBAL_GROUP]
    sliced_df = materialize(sorted_df)
    return OrderedGroups(sliced_df, tuple(keys), cut=len(sliced_df.inputFiles()) > 1)


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``."""
    return order_groups(df, keys, order_by).scan(**{output_col: row_number()}).rows
