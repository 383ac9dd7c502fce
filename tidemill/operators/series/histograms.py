"""Value histograms, heatmaps, and operators for series that represent cumulative histogram buckets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lag,
    lit,
    ln,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tidemill.functions.columns import alias_columns
from tidemill.functions.labels import numeric_tag, tag
from tidemill.functions.numbers import floor_to
from tidemill.functions.times import floor_time
from tidemill.operators.relational import with_group_aggregates, explode_range
from tidemill.operators.series.buckets import aggregate_by_time_bucket
from tidemill.operators.series.changes import counter_increase, with_previous
from tidemill.operators.series.points import SERIES
from tidemill.storage import materialize


def histogram(
    points: DataFrame,
    width: float,
    by: Sequence[str] = (),
    shown: tuple[float, float] | None = None,
) -> DataFrame:
    """Count values per bucket of the given ``width``, including empty buckets within the ``shown`` range."""
    non_null = points.filter(col("value").isNotNull())
    counts = non_null.groupBy(*by, floor_to("value", width).alias("lower_bound")).agg(
        count("*").alias("points")
    )
    if shown is None:
        return counts
    counts = materialize(counts)
    first_band = math.floor(shown[0] / width)
    last_band = math.ceil(shown[1] / width) - 1
    bands = explode_range(
        counts.select(*by).distinct(), "band", lit(first_band), lit(last_band), 1
    )
    zero_counts = bands.select(
        *by, (col("band") * float(width)).alias("lower_bound"), lit(0).alias("points")
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy(*by, "lower_bound")
        .agg(F.sum("points").alias("points"))
    )


def linear_bands(width: float) -> Column:
    """Build a linear heatmap scale where band ``k`` covers ``[k * width, (k + 1) * width)``."""
    band = floor(col("value") / width)
    return _band_struct("linear", band, band * float(width), (band + 1.0) * width)


def choose_band_size(points: DataFrame, num_bands: int = 10) -> float:
    """Choose a band size (1, 2 or 5 times a power of ten) that covers the value range in about ``num_bands`` bands."""
    target_size = (
        points.agg(F.max("value") - F.min("value")).first()[0] or num_bands
    ) / num_bands
    candidates = [
        factor * 10.0 ** math.floor(math.log10(target_size)) for factor in (1, 2, 5, 10)
    ]
    return min(candidates, key=lambda size: abs(math.log(size / target_size)))


def log_bands(
    base: float = 2.0, split: int = 1, zeros_as: float | None = None
) -> Column:
    """Build a logarithmic heatmap scale where band ``k`` starts at ``base ** (k / split)``.

    Zeros go in the band containing ``zeros_as``, or on a separate ``log_zero`` scale by default. Negative values are
    excluded.
    """
    value = (
        when(col("value") == 0, float(zeros_as)).otherwise(col("value"))
        if zeros_as
        else col("value")
    )

    def edge(band: Column) -> Column:
        return F.pow(lit(float(base)), band / split)

    # Floating-point error in the logarithm can put the band off by one, so check it against the band edges.
    approx = floor(ln(value) / math.log(base) * split)
    band = (
        when(edge(approx) > value, approx - 1)
        .when(edge(approx + 1) <= value, approx + 1)
        .otherwise(approx)
    )
    zero_band = _band_struct("log_zero", lit(0).cast("long"), lit(0.0), lit(0.0))
    return when(value > 0, _band_struct("log", band, edge(band), edge(band + 1))).when(
        value == 0, zero_band
    )


def _band_struct(scale: str, band: Column, lower: Column, upper: Column) -> Column:
    return struct(
        *alias_columns(
            {
                "scale": lit(scale),
                "band": band,
                "lower_bound": lower,
                "upper_bound": upper,
            }
        )
    )


def heatmap(
    points: DataFrame, step: timedelta, *scales: Column, weight: str | None = None
) -> DataFrame:
    """Count points, or sum their ``weight``, per time bucket and band on each scale.

    ``intensity`` is a cell's total divided by the maximum cell total on the same scale.
    """
    cells = points.filter(col("value").isNotNull()).select(
        floor_time("ts", step).alias("bucket"),
        (col(weight) if weight else lit(1)).alias("points"),
        inline(array(*scales)),
    )
    keys = ["scale", "bucket", "band", "lower_bound", "upper_bound"]
    counts = materialize(
        cells.filter(col("scale").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("points").alias("points"))
    )
    counts_with_max = with_group_aggregates(
        counts, ["scale"], F.max("points").alias("_fullest")
    )
    return counts_with_max.withColumn(
        "intensity", try_divide("points", "_fullest")
    ).drop("_fullest")


def upper_bound() -> Column:
    """Parse a cumulative bucket's ``le`` tag. ``+Inf`` becomes infinity and other non-numeric values become null."""
    return when(tag("le") == "+Inf", math.inf).otherwise(numeric_tag("le"))


def decumulate(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a non-cumulative ``bucket_count`` and a ``position`` ordered by ``bound``, per histogram and timestamp."""
    # A histogram has only a few series per timestamp, so the window partitions stay small.
    window = Window.partitionBy(*by, "ts").orderBy("bound", SERIES)
    prev_count = coalesce(lag("value").over(window), lit(0.0))
    return points.withColumns(
        {
            "position": row_number().over(window) - 1,
            "bucket_count": col("value") - prev_count,
        }
    )


def bucket_increases(
    counters: DataFrame, step: timedelta, by: Sequence[str]
) -> DataFrame:
    """Sum the increases of cumulative bucket counters per group, ``bound`` and time bucket."""
    increases = with_previous(counters).rows.withColumn("value", counter_increase())
    return aggregate_by_time_bucket(
        increases.dropna(subset="value"), step, {"value": "sum"}, [*by, "bound"]
    )


def bucket_quantiles(
    buckets: DataFrame, by: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Estimate a ``quantile`` per group and ``percent`` from one cumulative ``value`` per ``bound``.

    Assumes values are uniformly distributed within a bucket. A quantile in the ``+Inf`` bucket is clamped to the
    highest finite bound. Each group has one row per histogram bound, so the window partitions stay small.
    """
    window = Window.partitionBy(*by).orderBy("bound")
    bound = col("bound")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = buckets.withColumn("count", F.max("value").over(window)).withColumns(
        {
            "bound_below": lag(bound).over(window),
            "count_below": lag("count", default=0.0).over(window),
            "total": F.max(when(bound == math.inf, col("count"))).over(
                unbounded_window
            ),
        }
    )
    target_rank = col("total") * col("percent") / 100
    lower = coalesce("bound_below", lit(0.0))
    prev_count = col("count_below")
    interpolated = lower + (bound - lower) * try_divide(
        target_rank - prev_count, col("count") - prev_count
    )
    estimate = when(bound == math.inf, col("bound_below")).otherwise(interpolated)
    candidate_bound = when((col("total") > 0) & (col("count") >= target_rank), bound)
    exploded = cumulative.withColumn("percent", explode(lit(list(percents))))
    return exploded.groupBy(*by, "percent").agg(
        min_by(estimate, candidate_bound).alias("quantile")
    )
