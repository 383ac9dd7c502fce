"""Tests that windows over a series share one shuffle and that condition results are independent of partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support import at, make_df, collect_rows, settings, measure_shuffle
from tests.test_alerts import (
    condition,
    make_alert_rules,
    make_series_and_readings,
    through,
)
from tests.test_sliding import REFERENCE_REDUCERS, make_irregular_series
from tidemill.operators import alerts
from tidemill.operators.series.reducers import REDUCERS
from tidemill.operators.series.sliding import reduced_changes
from tidemill.sources.tables import SCHEMAS


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("10m", 2), ("-1", 6)])
def test_points_are_not_reshuffled_per_window(spark, broadcast_limit, shuffles):
    rng, num_points = random.Random(1), 3000
    series_df, readings_df = make_series_and_readings(
        load=[rng.uniform(6, 9) for _ in range(num_points)]
    )
    rules_df = make_alert_rules(
        {
            "frequency": 1000,
            "conditions": [
                condition(reducer=name, lookback_s=1000) for name in REDUCERS
            ],
        }
    )
    actual = []

    def evaluate():
        actual.extend(
            collect_rows(
                alerts.evaluate_conditions(
                    rules_df, series_df, readings_df, through(10 * num_points)
                ),
                "series_count",
            )
        )

    partition_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 1
    }
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit, **partition_conf},
    ):
        shuffled_rows = measure_shuffle(spark, evaluate).rows
    assert actual == [(1,)] * 30 * len(REDUCERS)
    assert shuffled_rows < (shuffles + 1) * num_points


def test_series_with_many_windows_is_split_into_lanes(monkeypatch):
    windows_per_lane = Counter()

    def spy_reduced_changes(points_df, keys, dense, num_tasks, windows_df):
        windows_per_lane.update(collect_rows(windows_df, "lane"))
        return reduced_changes(points_df, keys, dense, num_tasks, windows_df)

    monkeypatch.setattr(alerts, "_POINTS_PER_LANE", 1000)
    monkeypatch.setattr(alerts, "reduced_changes", spy_reduced_changes)
    rules_df = make_alert_rules(
        *[{"conditions": [condition(lookback_s=10 + span)]} for span in range(100)]
    )
    results_df = alerts.evaluate_conditions(
        rules_df, *make_series_and_readings(load=[7.0] * 100), through(1000)
    )
    assert collect_rows(results_df, "matches") == [(1,)] * 10_000
    assert len(windows_per_lane) == 10 and max(windows_per_lane.values()) <= 20


@pytest.mark.parametrize(
    ("dense_points", "per_lane"), [(2**13, 2**15), (2**13, 100), (40, 2**15)]
)
def test_conditions_handle_nulls_and_duplicates_regardless_of_partitioning(
    monkeypatch, dense_points, per_lane
):
    monkeypatch.setattr(alerts, "_DENSE_POINTS", dense_points)
    monkeypatch.setattr(alerts, "_POINTS_PER_LANE", per_lane, raising=False)
    values = [None, 1.0, 2.0, 4.0, -8.0]
    points_by_id = {
        None: make_irregular_series(1, values),
        1: make_irregular_series(2, values),
        2: make_irregular_series(3, values)[::2],
        3: [],
    }
    # A series with a null ID matches readings with a null series ID. A duplicated series is counted twice.
    series_ids = [None, 1, 2, 2, 3]
    series_df = make_df(
        SCHEMAS["metric_series"],
        [(series_id, "load", None) for series_id in series_ids],
    )
    rows = [
        (1, series_id, at(second), value)
        for series_id, points in points_by_id.items()
        for second, value in points
    ]
    superseded_rows = [(0, series_id, ts, 99.0) for _, series_id, ts, _ in rows[::3]]
    readings_df = make_df(
        SCHEMAS["metric_points"],
        [*rows, *rows[::5], *superseded_rows, (2, 1, None, 5.0), (3, 9, at(5), 5.0)],
    )
    cases = [(reducer, span) for reducer in REDUCERS for span in (4, 25)]
    rules_df = make_alert_rules(
        {
            "conditions": [
                condition("gt", [1.75], reducer=name, lookback_s=span)
                for name, span in cases
            ]
        }
    )

    expected = []
    for position, (name, span) in enumerate(cases):
        for tick in range(10, 341, 10):
            windows = [
                [
                    value
                    for second, value in points_by_id[series_id]
                    if tick - span < second <= tick
                ]
                for series_id in series_ids
            ]
            aggregates = [
                reference_reduce(name, window) for window in windows if window
            ]
            non_null = [value for value in aggregates if value is not None]
            expected.append(
                (
                    position,
                    at(tick),
                    len(aggregates),
                    sum(value > 1.75 for value in non_null),
                    not non_null,
                )
            )
    results_df = alerts.evaluate_conditions(
        rules_df, series_df, readings_df, through(340)
    )
    assert (
        sorted(
            collect_rows(
                results_df, "position", "tick", "series_count", "matches", "no_data"
            )
        )
        == expected
    )


def reference_reduce(reducer, window):
    non_null = [value for value in window if value is not None]
    return (
        len(window)
        if reducer == "count"
        else REFERENCE_REDUCERS[reducer](non_null) if non_null else None
    )


def test_handles_empty_inputs_and_preserves_session_config(spark):
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    rules_df, (series_df, readings_df) = make_alert_rules({}), make_series_and_readings(
        load=[7.0]
    )
    no_data_df = alerts.evaluate_conditions(
        rules_df, series_df, readings_df.filter(lit(False)), through(20)
    )
    assert collect_rows(no_data_df, "series_count", "no_data") == [(0, True)] * 2
    assert (
        collect_rows(
            alerts.evaluate_conditions(
                rules_df.filter(lit(False)), series_df, readings_df, through(20)
            )
        )
        == []
    )
    assert spark.conf.get(conf_key) == "true"
