"""Small hand-computed test cases for operators that are otherwise only checked against reference SQL."""

from datetime import date

import pytest
from pyspark.sql.functions import desc, lit

from tests.support import (
    at,
    collect_column,
    get_data_dir,
    make_df,
    points,
    collect_rows,
    run_sql,
)
from tidemill.functions.times import EPOCH, MILLISECOND, SECOND, TimeRange
from tidemill.operators import annotations
from tidemill.operators.series import (
    buckets,
    changes,
    combine,
    gaps,
    moving,
    ranges,
    selection,
)
from tidemill.plans import panels
from tidemill.sources.tables import SCHEMAS


def make_task_attempts(*overrides):
    defaults = {
        "dag_id": "d",
        "task_id": "a",
        "execution_date": at(0),
        "try_number": 1,
        "is_active": True,
    }
    return make_df(
        SCHEMAS["task_attempts"],
        [{**defaults, "attempt_id": i, **row} for i, row in enumerate(overrides)],
    )


def make_bucketed_points(*series):
    return points(*series).withColumnRenamed("ts", "bucket")


def test_counter_reset_yields_zero_difference_and_rate():
    counter_df = changes.with_previous(points([990, 10, 900, 700])).rows
    options = {"counter_max": 999, "reset_above": 50}
    actual = collect_rows(
        counter_df.orderBy("ts"), changes.difference(**options), changes.rate(**options)
    )
    assert actual == [(None, None), (20, 2), (890, 89), (0, 0)]


def test_legend_sorts_series_without_values_last():
    series_df = make_df("series_id long", zip(range(4)))
    legend_df = selection.sort_series(
        points([None], [-5], [3]), series_df, [desc("maximum")]
    )
    assert collect_column(legend_df, "series_id", "place") == [3, 2, 0, 1]


def test_series_table_keeps_null_points(spark):
    data_dir = get_data_dir("sf0.001")
    point_keys = run_sql(
        "SELECT DISTINCT series_id, ts FROM metric_points JOIN metric_series USING (series_id)",
        data_dir,
    )
    values = collect_column(panels.series_table(spark, data_dir), "value")
    assert len(values) == len(point_keys) and None in values


def test_trailing_windows_exclude_start_bound():
    totals_df = ranges.aggregate_over_time(
        points([1, 2, 4]), 20 * SECOND, 10 * SECOND, {"total": "sum"}
    )
    assert collect_rows(totals_df.orderBy("tick"), "tick", "total") == [
        (at(0), 1),
        (at(10), 3),
        (at(20), 6),
        (at(30), 4),
    ]


def test_counter_range_rates_adjust_for_resets():
    # The window ending at second 40 contains 10, 10, 4 and 15: increases of 0, 4 and 11 over 30 seconds.
    rates_df = ranges.counter_range_rates(
        points([99, 10, 10, 4, 15]), 40 * SECOND, 40 * SECOND
    ).drop("series_id", "tick")
    assert collect_rows(rates_df) == [
        pytest.approx((0.5, 20, 5 * 40 / 30, 1.1, 11, 1, 2))
    ]


def test_linear_trend_extrapolates_from_tick():
    trend_df = ranges.linear_trend(
        points([0, 100, 85, 80]), 30 * SECOND, 30 * SECOND, ahead=20 * SECOND
    )
    assert collect_rows(trend_df, "points", "slope", "predicted") == [
        pytest.approx((3, -1, 265 / 3 - 30))
    ]


def test_moving_statistics_require_full_window_and_skip_nulls():
    statistics = {
        name: getattr(moving.Frame, name)
        for name in ("median", "weighted_mean", "deviation")
    }
    result_df = moving.with_moving_statistics(
        points([None, 1, 6, 2]), 3, statistics
    ).rows.orderBy("ts")
    expected = [
        (None, None, None),
        (None, None, None),
        (3.5, 20 / 5, None),
        (2, 19 / 6, (14 / 3) ** 0.5),
    ]
    assert collect_rows(result_df, *statistics) == list(map(pytest.approx, expected))


def test_rate_integration_stops_at_bucket_boundary():
    integrated_df = buckets.integrate_rates(points([1, 3, 5, 7]), 25 * SECOND)
    assert collect_rows(integrated_df.orderBy("bucket"), "total", "area", "hits") == [
        (9, 20 + 40, 10 + 30 + 25),
        (7, 0, 0),
    ]


def test_stack_series_computes_cumulative_values_and_percentages():
    stacked_df = combine.stack_series(make_bucketed_points([1, 2], [3, -2])).orderBy(
        "bucket", "series_id"
    )
    actual = collect_rows(stacked_df, "stacked", "percent", "stacked_percent")
    assert actual == [(1, 25, 25), (4, 75, 100), (2, None, None), (0, None, None)]


def test_overlay_compares_bucket_with_previous_period():
    shifted_df = combine.overlay_previous_periods(
        make_bucketed_points([1, 5]), 10 * SECOND, [0, 1]
    ).filter("shift = 1")
    assert sorted(collect_rows(shifted_df, "bucket", "value", "change")) == [
        (at(10), 1, 4),
        (at(20), 5, None),
    ]


def test_counts_reporting_series_and_returns_single_series_value():
    readings = points([1, 2], [3]).withColumn("service", lit("s"))
    groups = make_df("service string", [("s",)])
    counts_df = gaps.count_reporting_series(
        readings, groups, TimeRange(at(0), at(20), "both"), 10 * SECOND
    ).orderBy("tick")
    assert collect_rows(counts_df, "series_count", "absent", "only_value") == [
        (2, None, None),
        (1, None, 2),
        (0, 1, None),
    ]


def test_fleet_rate_percentiles_exclude_decreasing_counters():
    percentiles_df = combine.fleet_rate_percentiles(
        points([0, 10], [0, 30], [0, 80], [50, 0]), [], 10 * SECOND, [50, 90]
    )
    assert collect_rows(percentiles_df, "members", "p50", "p90", "total") == [
        (3, 3, 8, 12)
    ]


def test_top_series_break_ties_by_name():
    series_df = make_df("series_id long, name string", [(1, "b"), (2, "a"), (3, "c")])
    top_df = selection.top_series(
        points([9, 1], [9, 5], [2, 3]), series_df, 1, {"peak": "max"}, {"quiet": "mean"}
    )
    assert sorted(collect_rows(top_df, "ranking", "name", "figure")) == [
        ("peak", "a", 9),
        ("quiet", "c", 2.5),
    ]


def test_flags_outlier_series_outside_percentile_band():
    result_df = selection.find_outlier_series(
        points([1, 5], [2, 2], [9, 9]), 75, 10 * SECOND
    ).orderBy("series_id")
    assert collect_rows(result_df, "mean", "mean_outside", "buckets_outside") == [
        (3, False, 1),
        (2, True, 1),
        (9, True, 2),
    ]


def test_find_events_requires_all_tags():
    rows = [
        (1, 1, None, ["deploy", "env: prod"]),
        (2, 2, 0, ["deploy:web", "env:prod"]),
        (3, 3, None, ["deploy"]),
    ]
    rows += [(4, 4, 7, ["deploy", "env:prod"]), (5, 99, None, ["deploy", "env:prod"])]
    events_df = make_df(
        "feed_id long, time_ms long, alert_id long, tags array<string>", rows
    ).withColumn("org_id", lit(1))
    matched_df = annotations.find_events(
        events_df,
        TimeRange(EPOCH, EPOCH + 9 * MILLISECOND),
        ["deploy", "env:prod"],
        False,
    )
    assert collect_column(matched_df, "feed_id", "place") == [2, 1]
