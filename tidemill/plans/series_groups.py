"""Queries that select, compare and combine series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    substring_index,
    try_divide,
    when,
)

from tidemill.functions import labels
from tidemill.functions.columns import matching_labels, alias_columns
from tidemill.functions.labels import name_matches_glob, segment, tag, tag_condition
from tidemill.functions.times import DAY, HOUR, MINUTE, QUARTER_HOUR, SECOND, TimeRange
from tidemill.operators.relational import lookup_join, union_all
from tidemill.operators.series import catalog, combine, gaps, histograms, selection
from tidemill.operators.series.buckets import aggregate_by_time_bucket
from tidemill.operators.series.points import BY_SERIES, SERIES
from tidemill.operators.statistics import Percentile, summarize
from tidemill.plans.inputs import (
    MONITORING_END,
    MONITORING_START,
    all_points,
    has_name,
    read_selected_points,
)
from tidemill.sources.tables import read_table
from tidemill.storage import materialize


def grouped_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate across series by metric, zone and 15-minute bucket."""
    series = read_table(spark, folder, "metric_series")
    groups = series.select(
        SERIES, segment(-1).alias("metric"), tag("zone", "").alias("zone")
    )
    statistics = {
        "series_count": "count",
        "distinct_values": "distinct",
        "total": "sum",
        "mean": "mean",
        "minimum": "min",
        "maximum": "max",
        "spread": "spread",
        "deviation": "deviation",
        "p95": Percentile(95),
    }
    points = lookup_join(all_points(spark, folder), groups, BY_SERIES)
    return combine.combine_series(
        points, QUARTER_HOUR, statistics, by=["metric", "zone"]
    )


def executor_fleet_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the quartiles and total of executor HDFS read rates per application and 10-second bucket."""
    counters = read_selected_points(
        spark,
        folder,
        name_matches_glob("?*.?*.executor.filesystem.hdfs.read_ops"),
        app=segment(0),
    )
    return combine.fleet_rate_percentiles(
        counters, ["app"], 10 * SECOND, (25, 50, 75)
    ).withColumnRenamed("members", "executors")


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a latency histogram per service with 25 ms buckets, including empty buckets below one second."""
    latencies = read_selected_points(
        spark, folder, has_name("latency_ms"), service=tag("service", "")
    )
    return histograms.histogram(latencies, 25, by=["service"], shown=(0, 1000))


def latency_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count latency points per hour in linear bins (25 ms) and log-scale bins (two per power of two)."""
    latencies = read_selected_points(spark, folder, has_name("latency_ms"))
    return histograms.heatmap(
        latencies, HOUR, histograms.linear_bands(25), histograms.log_bands(2, split=2)
    )


def histogram_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p95 and p99 request duration per service and 10-minute window from histogram bucket counters."""
    bound = histograms.upper_bound()
    series_filter = (
        has_name("request_seconds_bucket")
        & tag("service").isNotNull()
        & bound.isNotNull()
    )
    counters = read_selected_points(
        spark, folder, series_filter, service=tag("service"), bound=bound
    )
    increases = histograms.bucket_increases(counters, 10 * MINUTE, ["service"])
    quantiles = histograms.bucket_quantiles(
        increases, ["service", "bucket"], (50, 95, 99)
    )
    return quantiles.withColumnRenamed("quantile", "seconds")


def histogram_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative request duration histograms to the per-bucket counts that heatmaps require."""
    bound = histograms.upper_bound()
    series_filter = has_name("request_seconds_bucket") & bound.isNotNull()
    points = read_selected_points(
        spark,
        folder,
        series_filter,
        le=tag("le"),
        bound=bound,
        histogram=labels.tag_key(without=["le"]),
    )
    return histograms.decumulate(points, ["histogram"]).select(
        SERIES, "ts", "le", "position", "bucket_count"
    )


def stacked_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Stack the hourly mean request rates of each service's series, as absolute values and percentages."""
    request_rates = read_selected_points(
        spark, folder, has_name("requests_per_second"), service=tag("service", "")
    )
    stacked = combine.stack_series(
        aggregate_by_time_bucket(
            request_rates, HOUR, {"value": "mean"}, by=[SERIES, "service"]
        ),
        by=["service"],
    )
    return stacked.select(
        SERIES, "bucket", "service", "value", "stacked", "percent", "stacked_percent"
    )


def day_over_day_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hourly mean request rate with the same hour on each of the previous six days."""
    hourly_means = aggregate_by_time_bucket(
        read_selected_points(spark, folder, has_name("requests_per_second")),
        HOUR,
        {"value": "mean"},
    )
    overlay = combine.overlay_previous_periods(hourly_means, DAY, range(7)).filter(
        TimeRange(MONITORING_START, MONITORING_END).contains("bucket")
    )
    return overlay.select(
        SERIES, "bucket", col("shift").alias("days_back"), "value", "change"
    )


def series_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series matched by each selector, with the stored row count of each series."""
    is_prod_outside_zone_a = tag_condition("env", "=", "prod") & tag_condition(
        "zone", "!=", "zone-a"
    )
    selectors = {
        "chain": is_prod_outside_zone_a | tag_condition("le", ">", 1),
        "literal": labels.tag_in("zone", ["zone-b", "zone-c"], ignore_case=True),
        "not_literal": ~labels.tag_in("env", ["prod", "staging"]),
        "wildcard": labels.tag_like("mountpoint", "/data*"),
        "pattern": tag_condition("pod", "=~", r"\Apod-[0-9]+a\z"),
        "exact_tags": labels.has_exactly_tags(["env", "instance", "service", "zone"]),
        "glob": name_matches_glob("*.*.executor.{threadpool,jvm}.*"),
        "grep": col("name").contains("memory") & ~col("name").contains("Swap"),
    }
    series = read_table(spark, folder, "metric_series")
    matches = series.select(
        explode(matching_labels(selectors)).alias("selector"), SERIES
    )
    row_counts = (
        read_table(spark, folder, "metric_points")
        .groupBy(SERIES)
        .agg(count("*").alias("stored_rows"))
    )
    return (
        matches.join(row_counts, SERIES, "left")
        .fillna(0, "stored_rows")
        .select("selector", SERIES, "stored_rows")
    )


def series_value_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series that pass each value filter; ``companion`` selects timer means whose call count exceeded 25."""
    series = read_table(spark, folder, "metric_series")
    points = materialize(all_points(spark, folder))
    above_threshold = selection.filter_series_by_statistic(points, "max", ">", 25)
    matches_by_filter = {
        "average_above": selection.filter_series_by_statistic(
            points, F.round(avg("value"), 6), ">", 25
        ),
        "current_below": selection.filter_series_by_statistic(points, "last", "<", 25),
        "maximum_above": selection.filter_series_by_statistic(points, "max", ">", 100),
        "minimum_below": selection.filter_series_by_statistic(points, "min", "<", 0),
        "not_empty": selection.non_empty_series(points),
        "not_zero": selection.non_empty_series(points, zeros_are_empty=True),
        "companion": selection.find_related_series(
            series, above_threshold, r"\.count\z", ".mean"
        ),
    }
    matches = union_all(
        df.withColumn("filter_name", lit(name))
        for name, df in matches_by_filter.items()
    )
    point_counts = series.select(SERIES).join(
        summarize(points, BY_SERIES, {"points": "count"}), SERIES, "left"
    )
    return matches.join(point_counts.fillna(0, "points"), SERIES).select(
        "filter_name", SERIES, "points"
    )


def outlying_series(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each latency series' mean and count its hourly peaks when outside the p5-p95 range across series."""
    outlier_stats = selection.find_outlier_series(
        read_selected_points(spark, folder, has_name("latency_ms")), 95, HOUR
    )
    return outlier_stats.withColumnsRenamed(
        {"buckets": "hour_count", "buckets_outside": "hours_outside"}
    )


def top_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five series per metric for each of eight rankings."""
    series = read_table(spark, folder, "metric_series").withColumn(
        "metric", segment(-1)
    )
    descending_rankings = {
        "highest_average": "mean",
        "highest_current": "last",
        "highest_max": "max",
        "highest_total": "sum",
        "most_deviant": "variance",
    }
    ascending_rankings = {
        "lowest_average": "mean",
        "lowest_current": "last",
        "lowest_min": "min",
    }
    ranked = selection.top_series(
        all_points(spark, folder),
        series,
        5,
        descending_rankings,
        ascending_rankings,
        by=["metric"],
    )
    return ranked.select("metric", "ranking", "place", SERIES, "figure")


def tag_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each tag's values with usage counts and ranks in three sort orders. Instances use the short hostname."""
    tag_pairs = catalog.explode_tags(read_table(spark, folder, "metric_series"))
    normalized_value = when(
        col("tag_key") == "instance", substring_index("tag_value", ".", 1)
    ).otherwise(col("tag_value"))
    usage = catalog.tag_usage(tag_pairs.withColumn("tag_value", normalized_value))
    for sort_order in catalog.TEXT_ORDERS:
        usage = catalog.with_text_rank(
            usage, "tag_value", sort_order, f"{sort_order}_place", by=["tag_key"]
        )
    return usage


def series_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Build display names for each series from its name segments, a template and its distinguishing tags."""
    display_names = {
        "by_metric": segment(-1),
        "by_node": segment(1),
        "legend": labels.render_template("{{service}}/{{env}}"),
        "host": regexp_replace(tag("instance"), r":[0-9]+\z", ""),
        "short_label": labels.format_series_label("own_tags"),
    }
    return catalog.with_distinguishing_tags(
        read_table(spark, folder, "metric_series")
    ).select(SERIES, *alias_columns(display_names))


def series_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Count reporting request rate series per service every 15 minutes, keeping zero counts to expose missing data."""
    series_filter = has_name("requests_per_second") & tag("service").isNotNull()
    services = (
        read_table(spark, folder, "metric_series")
        .filter(series_filter)
        .select(tag("service").alias("service"))
    )
    request_rates = read_selected_points(
        spark, folder, series_filter, service=tag("service")
    )
    return gaps.count_reporting_series(
        request_rates,
        services,
        TimeRange(MONITORING_START, MONITORING_END, "right"),
        QUARTER_HOUR,
    )


def series_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each node's total, free and cached memory series into columns."""
    metric_by_column = {
        "mem_total": "node_memory_MemTotal",
        "mem_free": "node_memory_MemFree",
        "cached": "node_memory_Cached",
    }
    node_keys = {"instance": tag("instance", ""), "zone": tag("zone", "")}
    points = read_selected_points(
        spark,
        folder,
        has_name(*metric_by_column.values()),
        keep_nulls=True,
        name="name",
        **node_keys,
    )
    return combine.pivot_series(points, list(node_keys), "name", metric_by_column)


def merged_query_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the uptime, disk size and free disk space query results on instance and timestamp."""
    metric_by_column = {
        "value_a": "up",
        "value_b": "node_filesystem_size",
        "value_c": "node_filesystem_free",
    }
    points = read_selected_points(
        spark,
        folder,
        has_name(*metric_by_column.values()),
        name="name",
        instance=tag("instance", ""),
    )
    points = materialize(points)
    tables = {
        column: points.filter(has_name(name))
        for column, name in metric_by_column.items()
    }
    return combine.merge_tables(tables, ["instance", "ts"], BY_SERIES).withColumn(
        "row_no", col("row_no").cast("int")
    )


def series_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute used disk space (size minus free), its percentage of disk size and its ratio to node memory."""
    metric_names = (
        "node_filesystem_free",
        "node_filesystem_size",
        "node_memory_MemTotal",
    )
    points = read_selected_points(
        spark,
        folder,
        has_name(*metric_names),
        name="name",
        disk=labels.tag_key(),
        instance=tag("instance"),
    )
    points = materialize(points)
    free_space, disk_size, memory = (
        points.filter(has_name(name)) for name in metric_names
    )
    disks = combine.with_matching_value(free_space, disk_size, ["disk"], "size")
    disks = combine.with_matching_value(
        disks, memory.dropna(subset="instance"), ["instance"], "memory", "left"
    )
    used = col("size") - col("value")
    used_percent = try_divide(100 * used, "size")
    usage_columns = {
        "used": used,
        "used_percent": used_percent,
        "over_limit": used_percent > 75,
        "used_per_memory": try_divide(used, "memory"),
    }
    return disks.select(SERIES, "ts", *alias_columns(usage_columns))


def weighted_series_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean call duration per service and minute, weighting each node's timer mean by its call count."""
    name_segments = {"service": segment(2), "node": segment(3), "kind": segment(4)}
    timers = read_selected_points(
        spark,
        folder,
        name_matches_glob("stats.timers.?*.?*.{mean,count}"),
        **name_segments,
    )
    pivoted = combine.pivot_series(
        timers, ["service", "node"], "kind", {"value": "mean", "weight": "count"}
    )
    return combine.weighted_average(pivoted, MINUTE, ["service"]).withColumnRenamed(
        "weight", "calls"
    )


def series_set_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each set operation to high-latency and high-request-rate points, matching on pod and timestamp."""
    is_high_latency = has_name("latency_ms") & (col("value") > 100)
    is_high_request_rate = has_name("requests_per_second") & (col("value") > 50)
    points = read_selected_points(
        spark,
        folder,
        has_name("latency_ms", "requests_per_second"),
        name="name",
        pod=tag("pod", ""),
    )
    points = materialize(points.filter(is_high_latency | is_high_request_rate))
    return union_all(
        combine.apply_set_operation(
            points.filter(is_high_latency),
            points.filter(is_high_request_rate),
            operation,
            on=["pod"],
        ).select(lit(operation).alias("operation"), SERIES, "ts", "value")
        for operation in ("and", "unless", "or", "fallback")
    )
