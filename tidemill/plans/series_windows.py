"""Per-series queries: time bucketing, window functions and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, sqrt, unix_micros, when

from tidemill.functions.columns import alias_columns
from tidemill.functions.numbers import (
    apply_math,
    floor_divide,
    threshold_level,
    map_value_to_text,
)
from tidemill.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    TimeRange,
    micros,
    utc_date,
)
from tidemill.operators.ordered import running_sum
from tidemill.operators.relational import estimate_task_count, top_rows, union_all
from tidemill.operators.series import (
    buckets,
    changes,
    gaps,
    moving,
    ranges,
    reducers,
    selection,
    smoothing,
)
from tidemill.operators.series.moving import Frame
from tidemill.operators.series.points import SERIES, deduplicate_readings
from tidemill.operators.statistics import Percentile
from tidemill.plans.inputs import (
    LAST_DAY_START,
    MONITORING_END,
    MONITORING_START,
    all_points,
    has_name,
    read_selected_points,
)
from tidemill.sources.tables import read_table
from tidemill.storage import materialize, stored_bytes

_DEFAULT_AGGREGATES = {
    "total": "sum",
    "mean": "mean",
    "minimum": "min",
    "maximum": "max",
}


def bucket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact hourly summary statistics for each series, including the median and p95."""
    statistics = {
        "points": "count",
        "distinct_values": "distinct",
        **_DEFAULT_AGGREGATES,
        "spread": "spread",
        "deviation": "sample_deviation",
        "earliest": "first",
        "latest": "last",
        "mode": "mode",
        "median": "median",
        "p95": Percentile(95),
    }
    return buckets.aggregate_by_time_bucket(
        materialize(all_points(spark, folder)), HOUR, statistics
    )


def bucket_area(spark: SparkSession, folder: str) -> DataFrame:
    """Integrate per-second rates over six-hour buckets aligned to 01:00."""
    return buckets.integrate_rates(
        all_points(spark, folder), 6 * HOUR, origin=EPOCH + HOUR
    )


def auto_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each series to fit a panel's point limit over 4-day and 30-day ranges."""
    periods = {
        days: TimeRange(MONITORING_END - days * DAY, MONITORING_END, "both")
        for days in (4, 30)
    }
    points = materialize(all_points(spark, folder).filter(periods[30].contains("ts")))
    downsampled = union_all(
        buckets.downsample(points, period, _DEFAULT_AGGREGATES).withColumn(
            "range_days", lit(days)
        )
        for days, period in periods.items()
    )
    step = col("step_seconds").cast("int")
    return downsampled.select(
        "range_days", SERIES, "bucket", step, "mean", "total", "minimum", "maximum"
    )


def series_reducers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each series with every built-in alert reducer and a custom root mean square reducer."""
    custom_reducers = {"rms": sqrt(avg(col("value") * col("value")))}
    return reducers.reduce_series(
        materialize(all_points(spark, folder, keep_nulls=True)), custom=custom_reducers
    )


def legend_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute graph legend statistics for each series and null-handling mode."""
    statistic_names = "points total mean minimum maximum least_positive earliest current_value diff delta step_seconds"
    legends = reducers.legend_statistics(all_points(spark, folder, keep_nulls=True))
    return legends.select(SERIES, "null_mode", *statistic_names.split())


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 15-minute means per series and fill gaps by zero fill, forward fill and linear interpolation."""
    points = all_points(spark, folder).filter(
        TimeRange(MONITORING_START, MONITORING_END).contains("ts")
    )
    grid = gaps.fill_gaps(
        buckets.aggregate_by_time_bucket(points, QUARTER_HOUR, {"value": "mean"}),
        QUARTER_HOUR,
    )
    filled_columns = {
        "zero_filled": apply_math("value", "default"),
        "previous_filled": gaps.forward_fill(limit=100 * QUARTER_HOUR),
        "linear_filled": gaps.linear_fill(),
    }
    return grid.select(SERIES, "bucket", "value", *alias_columns(filled_columns))


def point_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute differences and rates between consecutive points, with overall and daily running totals."""
    series = changes.with_previous(
        all_points(spark, folder), running_total=running_sum("value")
    )
    series = series.subdivided(day=utc_date("ts")).scan(
        daily_total=running_sum("value")
    )
    change_columns = {
        "elapsed_seconds": changes.elapsed(),
        "difference": changes.difference(),
        "derivative": changes.rate(10 * SECOND),
        "counter_rate": changes.rate(non_negative=True),
        "changed": changes.changed(),
    }
    return series.rows.select(
        SERIES,
        "ts",
        "previous",
        *alias_columns(change_columns),
        "running_total",
        "daily_total",
    )


def moving_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five-point moving statistics and the trailing one-hour mean at each point."""
    points = moving.with_trailing_statistics(
        all_points(spark, folder, keep_nulls=True), HOUR, {"hour_mean": "mean"}
    )
    statistics = {
        "mean": Frame.mean,
        "median": Frame.median,
        "minimum": Frame.minimum,
        "maximum": Frame.maximum,
        "total": Frame.total,
        "weighted_mean": Frame.weighted_mean,
        "deviation": Frame.deviation,
    }
    return moving.with_moving_statistics(points, 5, statistics).rows.select(
        SERIES, "ts", *statistics, "hour_mean"
    )


def trailing_range_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each series over a trailing one-hour window, evaluated every 15 minutes."""
    statistics = {
        "points": "count",
        **_DEFAULT_AGGREGATES,
        "variance": "variance",
        "deviation": "deviation",
        "p90": Percentile(90),
    }
    return ranges.aggregate_over_time(
        all_points(spark, folder), HOUR, QUARTER_HOUR, statistics
    )


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five-minute rates of the CPU and request counters every minute, accounting for counter resets."""
    counters = read_selected_points(
        spark, folder, has_name("node_cpu", "request_seconds_bucket")
    )
    return ranges.counter_range_rates(counters, 5 * MINUTE, MINUTE)


def disk_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast free disk space four hours ahead from the trailing hour's linear trend, evaluated every 15 minutes."""
    free_space = read_selected_points(spark, folder, has_name("node_filesystem_free"))
    return ranges.linear_trend(
        free_space, HOUR, QUARTER_HOUR, ahead=4 * HOUR
    ).withColumn("slope", F.round("slope", 3))


def exponential_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Apply single and double exponential smoothing to each series' full history, with a one-step-ahead forecast."""
    smoothed = smoothing.smooth(all_points(spark, folder), alpha=0.3, beta=0.1)
    return smoothed.select(
        SERIES,
        "ts",
        "ewma",
        "level",
        (col("level") + col("trend")).alias("next_forecast"),
    )


def seasonal_forecast_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hourly request rates with a Holt-Winters forecast and its confidence bands.

    The forecast uses daily seasonality and extends one day past the end of the data.
    """
    request_rates = read_selected_points(spark, folder, has_name("requests_per_second"))
    period = TimeRange(MONITORING_START, MONITORING_END + DAY)
    return smoothing.seasonal_forecast(
        request_rates, period, HOUR, smoothing.HoltWinters(season=24)
    )


def masked_points(spark: SparkSession, folder: str) -> DataFrame:
    """Add series baselines to each point, with columns that mask values outside p5-p95, 0-100 or the last day."""
    baselines = {
        "mean_line": "mean",
        "p5_line": Percentile(5),
        "p95_line": Percentile(95),
    }
    points = selection.with_baselines(
        materialize(all_points(spark, folder)), {**baselines, "least": "min"}
    )
    derived_columns = {
        "trimmed": selection.mask_out_of_range("p5_line", "p95_line"),
        "in_bounds": selection.mask_out_of_range(0, 100),
        "sliced": when(
            TimeRange(LAST_DAY_START, MONITORING_END).contains("ts"), col("value")
        ),
        "from_zero": col("value") - col("least"),
    }
    return points.select(SERIES, "ts", *baselines, *alias_columns(derived_columns))


def series_math(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a panel's value transforms, text mappings and colour thresholds to each point."""
    derived_columns = {
        "scaled": apply_math(apply_math("value", "scale", 8), "offset", 10),
        "absolute": apply_math("value", "absolute"),
        "squared": apply_math("value", "power", 2),
        "inverse": apply_math("value", "invert"),
        "root": apply_math("value", "square_root"),
        "log_value": apply_math("value", "log"),
        "clamped": apply_math("value", "clamp", 0, 100),
        "rounded": apply_math("value", "round", 5),
        "mapped": map_value_to_text(
            "value", {0: "off"}, [(0, 50, "low"), (50, 80, "high")], otherwise="other"
        ),
        "level": threshold_level("value", [50, 80]),
    }
    return all_points(spark, folder, keep_nulls=True).select(
        SERIES, "ts", *alias_columns(derived_columns)
    )


def top_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest, lowest and most recent points per series and day."""
    readings = read_table(spark, folder, "metric_points")
    day_keys = [SERIES, "point_day"]
    num_partitions = estimate_task_count(readings, stored_bytes(readings), 4 * 2**20)
    # Take the top rows per six-hour bucket first, so no single task has to hold a full day of a dense series.
    period_columns = {
        "point_day": utc_date("ts"),
        "quarter": floor_divide(unix_micros("ts"), micros(6 * HOUR)),
    }
    points = deduplicate_readings(
        readings.withColumns(period_columns).repartition(
            num_partitions, SERIES, "quarter"
        ),
        along=list(period_columns),
    )
    sort_orders = {
        "top": [desc("value"), "ts"],
        "bottom": ["value", "ts"],
        "newest": [desc("ts")],
    }

    def get_daily_top_three(sort_order: list) -> DataFrame:
        return top_rows(
            top_rows(points, [*day_keys, "quarter"], sort_order, 3).repartition(
                num_partitions, *day_keys
            ),
            day_keys,
            sort_order,
            3,
        )

    ranked = union_all(
        get_daily_top_three(sort_order).withColumn("selection", lit(name))
        for name, sort_order in sort_orders.items()
    )
    return ranked.select(SERIES, "point_day", "selection", "place", "ts", "value")
