"""Data quality checks and profiling. Check results have a ``passed`` column; ``require_passed`` raises on failures."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    try_sum,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
)

from tidemill.functions.columns import holds, alias_columns, quoted, stack_rows
from tidemill.operators.documents import approximate_distinct

_MAX_NAMES_IN_ERROR = 100


class ChecksFailed(Exception):
    """Raised when data quality checks fail, to prevent downstream jobs from running."""


def require_passed(results_df: DataFrame, label_col: str) -> None:
    """Raise ``ChecksFailed`` if any row failed, listing the ``label_col`` values of the failed rows."""
    failures = (
        results_df.filter(~col("passed"))
        .groupBy(label_col)
        .count()
        .orderBy(label_col)
        .take(_MAX_NAMES_IN_ERROR)
    )
    if failures:
        raise ChecksFailed(
            "failed: "
            + ", ".join(f"{label} ({count} rows)" for label, count in failures)
        )


@dataclass(frozen=True)
class Check:
    """A data quality check that compares an aggregate with an expected value.

    If ``expected`` is omitted, the aggregate must be truthy: not null, 0, false or empty. A numeric ``expected`` must
    match within the relative ``tolerance``. A string ``expected`` is compared with the aggregate cast to a string.
    """

    observed: Column
    expected: float | str | None = None
    tolerance: float = 0.0

    def verdict(self, value: Column, data_type: DataType) -> dict[str, Column]:
        """Build the result columns: the observed value, as a number or a string, and a pass/fail flag."""
        is_numeric = isinstance(data_type, (NumericType, BooleanType))
        text = value.cast("string")
        number = value.cast("double") if is_numeric else text.try_cast("double")
        if self.expected is None:
            passed = number != 0 if is_numeric else text != ""
        elif isinstance(self.expected, str):
            passed = text == self.expected
        else:
            passed = number.between(
                *sorted(self.expected * (1 + sign * self.tolerance) for sign in (-1, 1))
            )
        return {
            "observed": when(lit(is_numeric), number),
            "observed_text": when(lit(not is_numeric), text),
            "passed": holds(passed),
        }


def run_checks(
    df: DataFrame, checks: Mapping[str, Check], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all checks in a single pass, returning one row per group and check."""
    observed_df = df.groupBy(*by).agg(
        *alias_columns({name: check.observed for name, check in checks.items()})
    )
    check_results = (
        {
            "check_name": name,
            **check.verdict(col(quoted(name)), observed_df.schema[name].dataType),
        }
        for name, check in checks.items()
    )
    return observed_df.select(*by, stack_rows(check_results))


def compare_with_earlier(
    df: DataFrame,
    date_col: str,
    metrics: Mapping[str, tuple[Column, float]],
    days_back: int = 7,
    ignore_zero: bool = False,
) -> DataFrame:
    """Compare daily metrics, given as (aggregate, threshold), with a baseline from ``days_back`` days earlier.

    The ratio of the larger value to the smaller must be below the threshold. If either is zero, the ratio is null and
    the check fails unless ``ignore_zero`` is set. A missing baseline always fails.
    """
    daily_df = df.groupBy(date_col).agg(
        *alias_columns({name: agg.cast("double") for name, (agg, _) in metrics.items()})
    )
    current_df = daily_df.select(
        date_col,
        stack_rows(
            {
                "metric": name,
                "current_value": col(quoted(name)),
                "_threshold": float(threshold),
            }
            for name, (_, threshold) in metrics.items()
        ),
    )
    current = col("current_value")
    baseline = col("earlier_value")
    baseline_df = current_df.select(
        date_add(date_col, days_back).alias(date_col),
        "metric",
        current.alias("earlier_value"),
    )
    ratio = when(
        (current != 0) & (baseline != 0),
        greatest(current, baseline) / least(current, baseline),
    )
    passed = coalesce(
        ratio < col("_threshold"), baseline.isNotNull() & lit(ignore_zero)
    )
    return (
        current_df.join(baseline_df, [date_col, "metric"], "left")
        .withColumns({"ratio": ratio, "passed": passed})
        .drop("_threshold")
    )


_METRICS_BY_TYPE: dict[type, dict[str, Callable[[Column], Column]]] = {
    DataType: {"non_null": F.count},
    NumericType: {
        "sum": try_sum,
        "min": F.min,
        "max": F.max,
        "avg": lambda value: avg(value.cast("double")),
    },
    BooleanType: {"true": count_if, "false": lambda value: count_if(~value)},
    StringType: {
        "len": lambda value: F.sum(length(value)),
        "approx_distinct": approximate_distinct,
    },
}


def profile(
    df: DataFrame,
    by: Sequence[str],
    exclude: Sequence[str] = (),
    extra_metrics: Mapping[tuple[str, str], Column] | None = None,
) -> DataFrame:
    """Compute type-specific column statistics for each ``by`` partition in a single pass.

    Each output row has ``col``, ``metric`` and either an exact ``value`` or, for distinct counts, an ``estimate``.
    ``extra_metrics`` adds custom aggregates keyed by (column, metric).
    """
    metrics = {("", "count"): F.count("*")}
    for field in df.schema:
        if field.name not in (*by, *exclude):
            metrics |= _build_field_metrics(field)
    metrics |= extra_metrics or {}
    metric_values = array(*[agg.cast("double") for agg in metrics.values()])
    metrics_df = (
        df.groupBy(*by)
        .agg(metric_values.alias("figures"))
        .select(*by, posexplode("figures").alias("index", "figure"))
    )
    col_name, metric = (get(lit(list(labels)), "index") for labels in zip(*metrics))
    is_estimate = metric == "approx_distinct"
    return metrics_df.select(
        *by,
        col_name.alias("col"),
        metric.alias("metric"),
        when(~is_estimate, col("figure")).alias("value"),
        when(is_estimate, col("figure").cast("long")).alias("estimate"),
    )


def _build_field_metrics(field: StructField) -> dict[tuple[str, str], Column]:
    return {
        (field.name, metric): agg_func(col(quoted(field.name)))
        for data_type, agg_funcs in _METRICS_BY_TYPE.items()
        if isinstance(field.dataType, data_type)
        for metric, agg_func in agg_funcs.items()
    }


def date_availability(
    df: DataFrame, date_col: str, start_date: date, end_date: date, by: Sequence[str]
) -> DataFrame:
    """Report whether data exists for each group and expected date, with the nearest and latest available dates.

    Ties for the nearest date resolve to the earlier one. Window partitions hold at most one row per calendar day.
    """
    expected_date = col("expected_date")
    available_df = (
        df.filter(col(date_col).isNotNull())
        .select(*by, col(date_col).alias("expected_date"))
        .distinct()
    )
    dates = explode(sequence(lit(start_date), lit(end_date)))
    expected_df = available_df.select(*by).distinct().withColumn("expected_date", dates)
    calendar_df = available_df.withColumn("found", expected_date).join(
        expected_df, [*by, "expected_date"], "full"
    )

    w = Window.partitionBy(*by)
    prev_date = F.max("found").over(w.orderBy(expected_date))
    next_date = F.min("found").over(w.orderBy(expected_date.desc()))
    is_next_closer = datediff(next_date, expected_date) < datediff(
        expected_date, prev_date
    )
    status_df = calendar_df.select(
        *by,
        expected_date,
        col("found").isNotNull().alias("present"),
        prev_date.alias("date_before"),
        next_date.alias("date_after"),
        when(is_next_closer, next_date)
        .otherwise(coalesce(prev_date, next_date))
        .alias("nearest_date"),
        F.max("found").over(w).alias("latest_date"),
    )
    return status_df.filter(expected_date.between(start_date, end_date))
