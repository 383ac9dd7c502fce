"""Tests for time series operators, using small inputs with known results."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, pandas_udf

from tests.support import (
    POINT_SCHEMA,
    at,
    collect_column,
    make_df,
    points,
    collect_rows,
    settings,
)
from tidemill.functions.times import MINUTE, SECOND, TimeRange
from tidemill.operators.series import (
    buckets,
    changes,
    combine,
    gaps,
    histograms,
    moving,
    reducers,
    selection,
    smoothing,
)
from tidemill.operators.series.points import (
    deduplicate_readings,
    table_to_series,
    with_null_mode,
)
from tidemill.sources.tables import SCHEMAS


def test_deduplication_keeps_latest_reading_even_if_value_is_missing():
    readings = [
        (1, 1, at(0), 5.0),
        (2, 1, at(0), math.nan),
        (4, 1, at(1), 7.0),
        (3, 1, at(1), 6.0),
    ]
    latest_df = deduplicate_readings(
        make_df(SCHEMAS["metric_points"], readings), keep_nulls=True
    )
    assert collect_column(latest_df, "value", "ts") == [None, 7]
    assert collect_column(with_null_mode(latest_df, "zero"), "value", "ts") == [0, 7]


def test_reducers():
    points_df = points(
        [1, 2, 3000], [1, 2, 4, 3000], [None, None], [30, 40, None], [5], [0, 2]
    )
    actual = {
        (series_id, name): value
        for series_id, name, value in collect_rows(reducers.reduce_series(points_df))
    }
    assert [actual[1, name] for name in ("sum", "avg", "count", "last", "median")] == [
        3003,
        1001,
        3,
        3000,
        2,
    ]
    assert actual[2, "median"] == 3
    assert {name for name in reducers.REDUCERS if actual[3, name] is not None} == {
        "count"
    }
    assert [
        actual[4, name] for name in ("diff", "percent_diff", "last")
    ] == pytest.approx([10, 100 / 3, 40])
    assert [
        actual[5, "diff"],
        actual[5, "percent_diff"],
        actual[6, "percent_diff"],
    ] == [0, 0, None]


def test_custom_pandas_udf_reducer():
    @pandas_udf("double")
    def midrange(values: pd.Series) -> float:
        return (values.min() + values.max()) / 2

    reduced_df = reducers.reduce_series(
        points([1, 2, 9]), ["max"], {"middle": midrange("value")}
    )
    assert sorted(collect_rows(reduced_df, "reducer", "value")) == [
        ("max", 9),
        ("middle", 5),
    ]


def test_legend_statistics():
    points_df = points(
        [1, None, 10, 8],
        [10, None],
        [1, 3, None, 10, 15],
        [1, 5, 10, 0, 10],
        [1, 2, 10, 8],
        [4, None, None],
    )
    legend = {
        (row.series_id, row.null_mode): row
        for row in reducers.legend_statistics(points_df).collect()
    }
    assert (
        legend[1, "keep"].mean,
        legend[1, "zero"].mean,
        legend[1, "keep"].range,
    ) == pytest.approx((19 / 3, 4.75, 9))
    assert legend[2, "keep"].current_value == 10
    assert [legend[series_id, "keep"].delta for series_id in (3, 4, 5)] == [14, 19, 17]
    assert [legend[6, mode].current_value for mode in ("keep", "skip", "zero")] == [
        None,
        4,
        0,
    ]


def test_aggregates_to_nearest_bucket_and_fills_gaps_over_period():
    rows = [
        (1, at(second), value)
        for start, value in ((0, 15), (1200, 20))
        for second in range(start, start + 600, 10)
    ]
    means_df = buckets.aggregate_by_time_bucket(
        make_df(POINT_SCHEMA, rows), 5 * MINUTE, {"value": "mean"}, nearest=True
    )
    grid_df = gaps.fill_gaps(means_df, 5 * MINUTE, period=TimeRange(at(0), at(34 * 60)))
    assert collect_column(grid_df, "value", "bucket") == [15, 15, 15, None, 20, 20, 20]


def test_forward_fill_and_linear_interpolation_respect_gap_limits():
    grid_df = points([None, 1, None, 3, None, None, None, 7, None]).withColumnRenamed(
        "ts", "bucket"
    )
    filled_df = grid_df.withColumns(
        {"held": gaps.forward_fill(20 * SECOND), "line": gaps.linear_fill(20 * SECOND)}
    )
    assert collect_column(filled_df, "held", "bucket") == [
        None,
        1,
        1,
        3,
        3,
        3,
        None,
        7,
        7,
    ]
    assert collect_column(filled_df, "line", "bucket") == [
        None,
        1,
        2,
        3,
        None,
        None,
        None,
        7,
        None,
    ]


def test_rollup_is_null_for_buckets_below_minimum_coverage():
    series_df = make_df(
        "series_id long, name string", [(1, "load"), (2, "calls.count")]
    )
    base_tier_df = buckets.build_base_tier(
        points([4], [4]), series_df, 10 * SECOND, buckets.DEFAULT_ROLLUP_RULES
    )
    assert collect_column(
        buckets.roll_up_tier(base_tier_df, 10 * SECOND, MINUTE), "value", "series_id"
    ) == [None, 4]
    with pytest.raises(ValueError, match="multiple"):
        buckets.roll_up_tier(base_tier_df, 10 * SECOND, 15 * SECOND)


def test_asof_join():
    probes_df = make_df(
        "series_id long, ts timestamp",
        [(1, at(second)) for second in (-5, 10, 19, 99)] + [(2, at(0))],
    )
    assert collect_column(
        changes.asof_join(probes_df, points([1, 2, 3])), "value", "ts"
    ) == [1, 2, 2, 3]


def test_trailing_statistics_match_brute_force_with_extreme_values():
    rng = random.Random(3)
    values = {
        second: rng.choice([None, 0.001, 2.0, 1e18])
        for second in sorted(rng.sample(range(-50, 250), 120))
    }
    points_df = make_df(
        POINT_SCHEMA, [(1, at(second), value) for second, value in values.items()]
    )
    actual_df = moving.with_trailing_statistics(
        points_df, 7 * SECOND, {stat: stat for stat in ("count", "sum", "min")}
    ).rows
    for end, stats in zip(
        values,
        collect_rows(actual_df.orderBy("ts"), "count", "sum", "min"),
        strict=True,
    ):
        window = [
            value
            for second, value in values.items()
            if end - 7 < second <= end and value is not None
        ]
        assert stats == pytest.approx(
            (len(window), sum(window), min(window)) if window else (0, None, None)
        )


def test_smoothing_across_slices_and_batches_matches_sequential_reference(spark):
    rng, alpha, beta = random.Random(1), 0.02, 0.1
    histories = [
        [rng.uniform(-5, 50) for _ in range(length)] for length in (3, 400, 1, 40)
    ]
    expected = []
    for history in histories:
        ewma, level, trend = history[0], history[0], 0.0
        for value in history:
            ewma = alpha * value + (1 - alpha) * ewma
            new_level = alpha * value + (1 - alpha) * (level + trend)
            level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
            expected.append(pytest.approx((ewma, level, trend), rel=1e-9, abs=1e-9))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        smoothed_df = smoothing.smooth(points(*histories), alpha, beta).orderBy(
            "series_id", "ts"
        )
        assert collect_rows(smoothed_df, "ewma", "level", "trend") == expected


def test_holt_winters_forecasts_stable_seasonality_exactly_and_flags_spikes():
    model = smoothing.HoltWinters(season=3)
    period = TimeRange(at(0), at(90))
    forecast_df = smoothing.seasonal_forecast(
        points([1, 5, 3, 1, 5, 3], [1, 5, 3, 11]), period, 10 * SECOND, model
    )
    assert (
        collect_column(forecast_df.where("series_id = 1"), "forecast", "bucket")
        == [1, 5, 3] * 2
    )
    assert collect_column(
        forecast_df.where("series_id = 2"), "aberration", "bucket"
    ) == [10, 0, 0, 0, 0, 0]


def test_histogram_includes_empty_buckets():
    counts_df = histograms.histogram(
        points([1, 2, 10, 11, 17, 20, 29, None]), 5, shown=(0, 30)
    )
    assert dict(collect_rows(counts_df)) == {0: 2, 5: 0, 10: 2, 15: 1, 20: 1, 25: 1}


def test_heatmap_counts():
    heatmap_df = histograms.heatmap(
        points([1, 1, 2, 2, 5, 3, 2, 3, 4]), MINUTE, histograms.linear_bands(2)
    )
    assert collect_rows(
        heatmap_df.orderBy("bucket", "band"), "lower_bound", "points"
    ) == [(0, 2), (2, 3), (4, 1), (2, 2), (4, 1)]


def test_log_bands_include_lower_bound():
    heatmap_df = histograms.heatmap(
        points([1000, 999, 0, -1]), MINUTE, histograms.log_bands(10)
    )
    assert sorted(collect_rows(heatmap_df, "scale", "band")) == [
        ("log", 2),
        ("log", 3),
        ("log_zero", 0),
    ]


def test_log_band_zero_substitution_and_automatic_band_size():
    heatmap_df = histograms.heatmap(
        points([2, 0]), MINUTE, histograms.log_bands(10, zeros_as=1)
    )
    assert collect_rows(heatmap_df, "scale", "band", "points") == [("log", 0, 2)]
    assert [
        histograms.choose_band_size(points(values))
        for values in ([0, 430], [1, 1.18], [7])
    ] == [50, 0.02, 1]


def test_converts_cumulative_buckets_to_per_bucket_counts():
    cumulative_df = points([10, 10, 0], [20, 10, 30], [30, 10, 40]).withColumn(
        "bound", col("series_id")
    )
    counts = collect_column(
        histograms.decumulate(cumulative_df, []), "bucket_count", "series_id", "ts"
    )
    assert counts == [10, 10, 0, 10, 0, 30, 10, 0, 10]


def test_quantiles_from_buckets():
    cumulative_df = make_df(
        "job int, bound double, value double",
        [(1, 1, 50), (1, 2, 40), (1, 4, 90), (1, math.inf, 100)],
    )
    assert collect_column(
        histograms.bucket_quantiles(cumulative_df, ["job"], [25, 70, 99]),
        "quantile",
        "percent",
    ) == [0.5, 3, 4]


def test_merge_keeps_conflicting_values_in_separate_rows():
    merged_df = combine.merge_tables(
        {"a": points([42]), "b": points([13]), "c": points([4], [7])},
        ["ts"],
        ["series_id"],
    )
    assert collect_rows(merged_df.orderBy("row_no"), "a", "b", "c") == [
        (42, 13, 4),
        (None, None, 7),
    ]


@pytest.mark.parametrize(
    ("sign", "as_bool", "expected"),
    [
        ("%", False, [1, None]),
        ("^", False, [49, 1]),
        (">", False, [7]),
        (">", True, [1, 0]),
    ],
)
def test_binary_operations(sign, as_bool, expected):
    combined_df = combine.apply_binary_operator(
        points([7, -1, 5]), points([2, 0]), sign, [], as_bool
    )
    assert collect_column(combined_df, "value", "ts") == expected


def test_aggregates_across_series():
    combined_df = combine.combine_series(
        points([2, 1], [3, None], [4]), 10 * SECOND, {"all": "product", "mid": "median"}
    )
    assert collect_rows(combined_df.orderBy("bucket"), "all", "mid") == [
        (24, 3),
        (1, 1),
    ]


def test_counts_series_by_value():
    counts_df = combine.count_values(points([0, 1], [1, None], [2]), MINUTE)
    assert dict(collect_rows(counts_df, "value", "series_count")) == {1: 2, 2: 1}


def test_fallback_returns_right_only_when_left_is_empty():
    left_df, right_df = points([1]), points([2])
    assert collect_column(
        combine.apply_set_operation(left_df, right_df, "fallback"), "value"
    ) == [1]
    assert collect_column(
        combine.apply_set_operation(left_df.where("value > 1"), right_df, "fallback"),
        "value",
    ) == [2]


def test_filters_and_limits_series():
    points_df = points([0, 0], [None], [1, 9])
    assert collect_column(
        selection.non_empty_series(points_df), "series_id", "series_id"
    ) == [1, 3]
    assert collect_column(
        selection.non_empty_series(points_df, zeros_are_empty=True), "series_id"
    ) == [3]
    assert collect_column(
        selection.filter_series_by_statistic(points_df, "last", "<", 5), "series_id"
    ) == [1]
    assert collect_column(
        selection.limit_points(points_df, 1, newest=True), "value", "series_id"
    ) == [0, None, 9]
    series_df = make_df("series_id long, name string", [(1, "b"), (2, "a")])
    assert collect_rows(selection.limit_series(series_df, 1)) == [(2, "a", 1)]
    assert sorted(collect_rows(selection.limit_series(series_df, None))) == [
        (1, "b", 2),
        (2, "a", 1),
    ]


def test_converts_query_results_to_series():
    df = make_df(
        "time long, host string, low int, high double",
        [(int(at(0).timestamp()), "a", 1, None)],
    )
    assert collect_rows(table_to_series(df)) == [
        ("a low", at(0), 1),
        ("a high", at(0), None),
    ]
    assert collect_column(table_to_series(df.drop("high")), "series") == ["a"]
    assert collect_column(table_to_series(df.drop("host", "high")), "series") == ["low"]
    with pytest.raises(ValueError, match="no column named time"):
        table_to_series(df.drop("time"))
