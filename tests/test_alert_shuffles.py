"""Tests that alert evaluation shuffles series points rather than window panes."""

import random

from tests.support import at, make_df, collect_rows, measure_shuffle
from tests.test_alerts import (
    condition,
    make_alert_rules,
    make_series_and_readings,
    through,
)
from tidemill import storage
from tidemill.operators import alerts
from tidemill.operators.series.reducers import REDUCERS
from tidemill.operators.series.sliding import reduced_changes
from tidemill.streaming.metrics import StreamingAlertEvaluator


def test_points_are_shuffled_at_most_once_per_window_spec(spark):
    series_df, readings_df = make_series_and_readings(load=[7.0] * 3000)
    rules_df = make_alert_rules(
        *[{"conditions": [condition(lookback_s=20 * span)]} for span in range(1, 11)]
    )
    actual, num_point_window_pairs = [], 10 * 3000

    def evaluate():
        actual.extend(
            collect_rows(
                alerts.evaluate_conditions(
                    rules_df, series_df, readings_df, through(30_000)
                ),
                "matches",
            )
        )

    assert (
        measure_shuffle(spark, evaluate).rows - len(actual)
        < 1.5 * num_point_window_pairs
    )
    assert actual == [(1,)] * num_point_window_pairs


def test_preaggregating_dense_points_preserves_results():
    rng = random.Random(1)
    keys = ["reducer", "every", "span"]
    samples = [
        (at(second), rng.choice([None, *range(-4, 9)]))
        for second in rng.sample(range(400), 120)
    ]
    rows = [
        (reducer, 10_000_000, 25_000_000, *point)
        for reducer in REDUCERS
        for point in samples
    ]
    points_df = make_df(
        "reducer string, every long, span long, ts timestamp, value double", rows
    )
    preaggregated, baseline = (
        set(collect_rows(reduced_changes(points_df, keys, dense)))
        for dense in (True, False)
    )
    assert preaggregated == baseline and len(preaggregated) > 200


def test_sort_partitions_scale_with_tick_count(monkeypatch):
    monkeypatch.setattr(alerts, "_TICKS_PER_TASK", 10, raising=False)
    series_df, readings_df = make_series_and_readings(load=[7.0] * 100)
    rules_df = make_alert_rules(*[{"conditions": [condition(lookback_s=20)]}] * 3)
    states_df = alerts.compute_rule_states(
        alerts.evaluate_conditions(rules_df, series_df, readings_df, through(1000))
    )
    assert (
        states_df.rdd.getNumPartitions() >= 30 and len(collect_rows(states_df)) == 300
    )


def test_input_partitions_scale_with_window_fan_out(monkeypatch):
    partition_counts = []

    def spy_reduced_changes(points_df, *args):
        partition_counts.append(points_df.rdd.getNumPartitions())
        return reduced_changes(points_df, *args)

    monkeypatch.setattr(alerts, "_POINTS_PER_SENDER", 2, raising=False)
    monkeypatch.setattr(alerts, "reduced_changes", spy_reduced_changes)
    series_df, readings_df = make_series_and_readings(load=[7.0] * 100)
    rules_df = make_alert_rules(
        *[{"conditions": [condition(lookback_s=span)]} for span in (20, 40)]
    )
    assert (
        collect_rows(
            alerts.evaluate_conditions(rules_df, series_df, readings_df, through(1000)),
            "matches",
        )
        == [(1,)] * 200
    )
    assert partition_counts == [100]


def test_streaming_alerts_write_each_readings_batch_once(spark, monkeypatch, tmp_path):
    stored_columns = []
    original_store = storage._store

    def spy_store(df, path):
        stored_columns.extend(df.columns)
        return original_store(df, path)

    monkeypatch.setattr(storage, "_store", spy_store)
    series_df, readings_df = make_series_and_readings(load=[7.0] * 10)
    readings_df.write.parquet(f"{tmp_path}/input")
    job = StreamingAlertEvaluator(
        f"{tmp_path}/job",
        make_alert_rules({"conditions": [condition(lookback_s=20)]}),
        series_df,
        through(100),
    )
    job.start(
        spark.readStream.schema(readings_df.schema).parquet(f"{tmp_path}/input")
    ).awaitTermination()
    assert collect_rows(job.read(), "prev_state", "new_state") == [
        ("pending", "alerting")
    ]
    assert stored_columns and "point_id" not in stored_columns
    assert [job.readings.read_batch(batch_id).count() for batch_id in (0, 1)] == [10, 0]


def test_values_that_do_not_change_condition_results_are_not_shuffled(spark):
    num_points, thresholds = 1000, range(10)
    series_df, readings_df = make_series_and_readings(
        load=[20.0 + tick % 7 for tick in range(num_points - 2)] + [None, -1.0]
    )
    rules_df = make_alert_rules(
        *[{"conditions": [condition("gt", [threshold])]} for threshold in thresholds]
    )
    actual = []

    def evaluate():
        states_df = alerts.compute_rule_states(
            alerts.evaluate_conditions(
                rules_df, series_df, readings_df, through(10 * num_points)
            )
        )
        actual.extend(
            state
            for *_, state in sorted(
                collect_rows(states_df, "alert_id", "tick", "state")
            )
        )

    assert measure_shuffle(spark, evaluate).rows - len(actual) < 3 * num_points
    assert actual == (["alerting"] * (num_points - 2) + ["no_data", "ok"]) * len(
        thresholds
    )
