"""Tests comparing trailing medians, standard deviations and pane-based alert reducers with brute-force results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import POINT_SCHEMA, at, make_df, collect_rows, settings
from tests.test_alerts import condition, make_alert_rules, through
from tidemill.functions.times import SECOND, micros
from tidemill.operators.alerts import evaluate_conditions
from tidemill.operators.series.reducers import REDUCERS
from tidemill.operators.series.sliding import reduced_changes, trailing_distribution
from tidemill.sources.tables import SCHEMAS

REFERENCE_REDUCERS = {
    "avg": statistics.mean,
    "sum": sum,
    "min": min,
    "max": max,
    "count_non_null": len,
    "median": statistics.median,
    "last": lambda values: values[-1],
    "diff": lambda values: values[-1] - values[-2:][0],
    "percent_diff": lambda values: abs(100 * (values[-1] / values[-2:][0] - 1)),
}


def make_irregular_series(seed: int, values: list) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (second, rng.choice(values))
        for second in sorted(rng.sample([*range(60), *range(100, 300, 9)], 50))
    ]


def test_trailing_median_and_stddev_across_batches_and_after_extreme_values(spark):
    series = {
        series_id: make_irregular_series(
            series_id, [None, None, 0.1, 0.1, 0.1, 2.0, -3.0, 1e15]
        )
        for series_id in range(4)
    }
    expected = []
    for series_id, points in series.items():
        for window_end, _ in points:
            window = [
                value
                for second, value in points
                if window_end - 10 < second <= window_end
            ]
            non_null = [value for value in window if value is not None]
            stats = (
                (
                    statistics.median(non_null),
                    pytest.approx(statistics.pstdev(non_null)),
                )
                if non_null
                else (None, None)
            )
            expected.append((len(window), len(non_null), *stats))
    points_df = make_df(
        POINT_SCHEMA,
        [
            (series_id, at(second), value)
            for series_id, points in series.items()
            for second, value in points
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        stats_df = trailing_distribution(points_df, micros(10 * SECOND), ["series_id"])
        assert [row[2:] for row in sorted(collect_rows(stats_df))] == expected


def test_all_reducers_handle_lookbacks_not_divisible_by_evaluation_interval():
    points = make_irregular_series(1, [None, 1.0, 2.0, 4.0, -8.0])
    keys = ["reducer", "every", "span"]
    cases = [
        (reducer, *timing)
        for reducer in REDUCERS
        for timing in [(5, 5), (7, 3), (4, 30), (3, 7), (1, 20)]
    ]
    rows = [
        (name, interval * 10**6, lookback * 10**6, *point)
        for name, interval, lookback in cases
        for point in points
    ]
    rows = make_df("reducer string, every long, span long, ts long, value double", rows)
    reduced_df = reduced_changes(rows.withColumn("ts", timestamp_seconds("ts")), keys)
    changes = {row[:4]: row[4:] for row in collect_rows(reduced_df)}
    for name, interval, lookback in cases:
        state = (False, None)
        for tick in range(0, 340, interval):
            if change := changes.get(
                (name, interval * 10**6, lookback * 10**6, tick * 10**6)
            ):
                assert change[2:] == state != change[:2], (
                    name,
                    interval,
                    lookback,
                    tick,
                )
                state = change[:2]
            window = [
                value for second, value in points if tick - lookback < second <= tick
            ]
            non_null = [value for value in window if value is not None]
            expected = (
                (len(window) or None)
                if name == "count"
                else REFERENCE_REDUCERS[name](non_null) if non_null else None
            )
            assert state == pytest.approx((bool(window), expected)), (
                name,
                interval,
                lookback,
                tick,
            )


def test_scales_to_one_day_lookback_evaluated_every_ten_seconds(spark):
    # Exploding each point into every evaluation window that contains it would produce over a billion rows.
    epoch_seconds = col("id") + at(0).timestamp()
    readings_df = spark.range(1, 86_401).select(
        "id", lit(0), timestamp_seconds(epoch_seconds), col("id").cast("double")
    )
    conditions = [
        condition("gt", [40_000], lookback_s=86_400, reducer=name)
        for name in ("avg", "median")
    ]
    rules = make_alert_rules({"conditions": conditions})
    inputs = make_df(SCHEMAS["metric_series"], [(0, "load", None)]), readings_df.toDF(
        "point_id", "series_id", "ts", "value"
    )
    firing_by_condition = (
        evaluate_conditions(rules, *inputs, through(180_000))
        .filter("firing")
        .groupBy("position")
    )
    assert (
        collect_rows(
            firing_by_condition.agg(F.min("tick"), F.max("tick")).drop("position")
        )
        == [(at(80_000), at(172_790))] * 2
    )
