"""Queries for data quality checks and scheduler reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    year,
)

from tidemill.functions import times
from tidemill.functions.columns import alias_columns
from tidemill.functions.numbers import finite_or_null
from tidemill.operators import quality, runs
from tidemill.operators.quality import Check
from tidemill.plans.inputs import MONITORING_END
from tidemill.sources.tables import read_table
from tidemill.sources.warehouse import Table
from tidemill.storage import create_scratch_folder


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the task log's columns by day, write the statistics to a partitioned table and read them back."""
    attempts = read_table(spark, data_dir, "task_attempts").withColumn(
        "ds", times.utc_date("execution_date")
    )
    stats_table = Table(spark, create_scratch_folder(spark, "statistics"), ["ds"])
    stats_table.replace_partitions(
        quality.profile(attempts, ["ds"], exclude=["attempt_id"])
    )
    return stats_table.read()


def table_checks(
    spark: SparkSession, data_dir: str, *, fail: bool = False
) -> DataFrame:
    """Check that each site's revenue data is present, complete for 2017 and plausible.

    If ``fail`` is true, raise when any check fails.
    """
    checks = {
        "has_revenue": Check(count(finite_or_null("revenue"))),
        "least_revenue": Check(F.min(finite_or_null("revenue"))),
        "has_holiday": Check(F.max("holiday")),
        "days_2017": Check(
            count_distinct(when(year("business_date") == 2017, col("business_date"))),
            365,
            0.05,
        ),
        "top_weeknum": Check(F.max("weeknum"), 7),
        "last_date": Check(F.max("business_date"), "2017-12-31"),
    }
    results = quality.run_checks(
        read_table(spark, data_dir, "daily_revenue"), checks, by=["site_id"]
    )
    if fail:
        quality.require_passed(results, "check_name")
    return results


def week_over_week_check(
    spark: SparkSession, data_dir: str, *, fail: bool = False
) -> DataFrame:
    """Check the week-over-week ratio of each daily revenue metric against its threshold.

    If ``fail`` is true, raise when any metric fails its check.
    """
    metrics = {
        "reports": (count("*"), 1.5),
        "revenue": (coalesce(F.sum(finite_or_null("revenue")), lit(0.0)), 1.1),
        "workdays": (count_if(col("holiday") == 0), 2),
    }
    results = quality.compare_with_earlier(
        read_table(spark, data_dir, "daily_revenue"), "business_date", metrics
    )
    if fail:
        quality.require_passed(results, "metric")
    return results


def partition_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data availability for each site and day of 2017, along with the nearest available dates."""
    reports = read_table(spark, data_dir, "daily_revenue")
    return quality.date_availability(
        reports, "business_date", date(2017, 1, 1), date(2017, 12, 31), by=["site_id"]
    )


def run_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each DAG's runs and current task instances by state for the scheduler overview."""
    return runs.state_counts(read_table(spark, data_dir, "task_attempts"))


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task instance's duration, with and without failed attempts, and its start offset in the DAG run."""
    return runs.task_durations(
        read_table(spark, data_dir, "task_attempts"), now=MONITORING_END
    )


def landing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between the end of each task instance's schedule interval and its completion."""
    return runs.landing_times(read_table(spark, data_dir, "task_attempts"))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields and relative timestamps from each attempt's start, for reports and partition names."""
    start = col("start_date")
    fields = {
        "ds_nodash": times.format_date(times.utc_date(start), "yyyyMMdd"),
        **{
            name: times.calendar_field(start, name)
            for name in ("day_of_week", "hour", "days_in_month", "epoch_seconds")
        },
        "week_start": times.snap_time(start, "week"),
        "month_ago": times.shift_time(start, -1, "month"),
        "yesterday_end": times.snap_time(
            times.shift_time(start, -1, "day"), "day", to_end=True
        ),
        "nearest_quarter": times.nearest_time(start, times.QUARTER_HOUR),
    }
    return read_table(spark, data_dir, "task_attempts").select(
        "attempt_id", *alias_columns(fields)
    )
