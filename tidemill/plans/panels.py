"""Additional dashboard panel queries: flat tables, legends, limits, aliases, ratios and moving windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat,
    desc,
    lit,
    transform,
    when,
)

from tidemill.functions.columns import alias_columns
from tidemill.functions.labels import (
    render_alias,
    name_matches_glob,
    natural_sort_key,
    replace_tag,
    segment,
    tag,
    tag_entries,
)
from tidemill.functions.numbers import round_significant
from tidemill.functions.times import HOUR, MINUTE, micros
from tidemill.operators.documents import TermsAggregation, top_terms
from tidemill.operators.relational import lookup_join, union_all
from tidemill.operators.series import catalog, changes, combine, moving, selection
from tidemill.operators.series.buckets import aggregate_by_time_bucket
from tidemill.operators.series.points import BY_SERIES, SERIES, series_to_table
from tidemill.operators.series.sliding import trailing_distribution
from tidemill.plans.inputs import (
    all_points,
    has_name,
    read_request_documents,
    read_selected_points,
)
from tidemill.sources.tables import read_table
from tidemill.storage import materialize


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all points of cataloged series, including nulls, into a table with environment and service columns."""
    points = all_points(spark, data_dir, keep_nulls=True)
    return series_to_table(
        points, read_table(spark, data_dir, "metric_series"), ["service", "env"]
    )


def legend_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series for a legend by descending maximum value, then by name in natural sort order."""
    series = read_table(spark, data_dir, "metric_series").select(SERIES, "name")
    legend = selection.sort_series(
        all_points(spark, data_dir), series, [desc("maximum"), natural_sort_key("name")]
    )
    return legend.select(SERIES, "name", "maximum", "place")


def free_memory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of free to total memory, matching points on instance and timestamp."""
    free_memory, total_memory = (
        read_selected_points(
            spark,
            data_dir,
            has_name(name) & tag("instance").isNotNull(),
            instance=tag("instance"),
        )
        for name in ("node_memory_MemFree", "node_memory_MemTotal")
    )
    return combine.apply_binary_operator(
        free_memory, total_memory, "/", on=["instance"]
    )


def zone_load_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' hourly mean request rate as a percentage of its zone's total."""
    load = read_selected_points(
        spark, data_dir, has_name("requests_per_second"), zone=tag("zone", "")
    )
    hourly_means = aggregate_by_time_bucket(
        load, HOUR, {"value": "mean"}, by=[SERIES, "zone"]
    ).withColumnRenamed("bucket", "ts")
    return combine.as_percent(hourly_means, by=["zone"])


def windowed_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA, Holt-smoothed value and four-point lag of each series over a five-point moving window."""
    statistics = {
        "ewma": lambda frame: frame.smoothed(alpha=0.3),
        "holt": lambda frame: frame.smoothed(alpha=0.3, beta=0.1),
        "delayed": moving.Frame.oldest,
    }
    return moving.with_moving_statistics(
        all_points(spark, data_dir), 5, statistics
    ).rows.drop("value")


def moving_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-minute minimum and maximum at each point of a series."""
    extremes = moving.with_trailing_statistics(
        all_points(spark, data_dir), 30 * MINUTE, {"low": "min", "high": "max"}
    )
    return extremes.rows.drop("value")


def moving_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-hour median and standard deviation at each point of a series.

    The standard deviation is null unless at least 10% of the points in the window are non-null.
    """
    window_stats = trailing_distribution(
        all_points(spark, data_dir, keep_nulls=True), micros(HOUR), BY_SERIES
    )
    return window_stats.withColumn(
        "deviation", when(10 * col("valid") >= col("points"), col("deviation"))
    )


def limited_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 100 and latest 100 points from each of the first five non-empty series per metric."""
    points = materialize(all_points(spark, data_dir))
    series = read_table(spark, data_dir, "metric_series").join(
        selection.non_empty_series(points), SERIES
    )
    limited_series = selection.limit_series(
        series.select(SERIES, "name", segment(-1).alias("metric")), 5, by=["metric"]
    )
    points = lookup_join(points, materialize(limited_series), BY_SERIES)
    return union_all(
        selection.limit_points(points, 100, descending).withColumn(
            "direction", lit(direction)
        )
        for direction, descending in (("asc", False), ("desc", True))
    ).select(
        "metric", "direction", "series_place", "point_place", SERIES, "ts", "value"
    )


def series_tag_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a node number tag to each series, shorten its zone tag to a letter and render an alias from the new tags."""
    series = read_table(spark, data_dir, "metric_series")
    series = series.withColumn(
        "tags",
        replace_tag("node", "$1", source="instance", pattern=r"node-([0-9]+)\..*"),
    )
    series = series.withColumn(
        "tags", replace_tag("zone", "$1", source="zone", pattern="zone-([A-Za-z])")
    )
    tag_pairs = transform(
        tag_entries(), lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    alias = render_alias("$m.$col $1 $tag_node [[tag_zone]] $other")
    return series.select(
        SERIES, array_join(tag_pairs, ",").alias("tag_text"), alias.alias("alias")
    )


def wrapping_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute executor read deltas and rates from 32-bit counters.

    A decrease is treated as a wraparound, or as a counter reset if wrapping implies over a million reads per second.
    """
    counters = changes.with_previous(
        read_selected_points(
            spark, data_dir, name_matches_glob("*.*.executor.filesystem.hdfs.read_ops")
        )
    )
    counter_options = {"counter_max": 2**32 - 1, "reset_above": 1e6}
    metrics = {
        "reads": changes.difference(**counter_options),
        "rate": changes.rate(**counter_options),
    }
    return counters.rows.select(SERIES, "ts", *alias_columns(metrics))


def timer_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract service names from timer metrics as dashboard variable options, ranked by the number in each name."""
    services = catalog.variable_values(
        read_table(spark, data_dir, "metric_series"),
        "name",
        r"\Astats\.timers\.([^.]+)\.",
    )
    return catalog.with_text_rank(services, "value", "number", "place")


def slowest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top two devices by mean latency, among devices with at least three requests."""
    terms_agg = TermsAggregation(
        "device", size=2, order_by=round_significant(avg("latency_ms"), 9), min_count=3
    )
    devices = top_terms(
        read_request_documents(spark, data_dir), terms_agg, within=["client_id"]
    )
    return devices.withColumnRenamed("figure", "avg_latency")
