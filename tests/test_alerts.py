"""Tests for alert rules, alert history, and annotations."""

from pyspark.sql.functions import col

from tests.support import (
    at,
    collect_column,
    get_data_dir,
    make_df,
    points,
    collect_rows,
)
from tidemill.functions.times import EPOCH, MILLISECOND, SECOND, TimeRange
from tidemill.jobs.alerting import AlertHistory
from tidemill.operators import alerts, annotations
from tidemill.plans import alerting
from tidemill.sources.tables import SCHEMAS, read_table


def condition(evaluator="gt", params=(5,), metric="load", **overrides):
    return {
        "metric": metric,
        "lookback_s": 10,
        "reducer": "avg",
        "evaluator": evaluator,
        "params": params,
        **overrides,
    }


def make_alert_rules(*rules):
    defaults = {
        "org_id": 1,
        "name": "rule",
        "paused": False,
        "frequency": 10,
        "conditions": [condition()],
    }
    return make_df(
        SCHEMAS["alert_rules"],
        [{**defaults, "alert_id": index, **rule} for index, rule in enumerate(rules)],
    )


def make_series_and_readings(**values_by_name):
    """Create series and readings DataFrames with one reading per tick from second 10. Use ``...`` to skip a reading."""
    series_df = make_df(
        SCHEMAS["metric_series"],
        [(series_id, name, None) for series_id, name in enumerate(values_by_name)],
    )
    rows = [
        (100 * series_id + tick, series_id, at(10 * tick), value)
        for series_id, values in enumerate(values_by_name.values())
        for tick, value in enumerate(values, 1)
        if value is not ...
    ]
    return series_df, make_df(SCHEMAS["metric_points"], rows)


def through(end, start=0):
    return TimeRange(at(start), at(end), "right")


def test_evaluators_and_missing_data():
    cases = [
        (condition("gt", [3]), False, False),
        (condition("within_range", [100, 1]), True, False),
        (condition("outside_range", [100, 1]), False, False),
        (condition("outside_range", [100, 4]), True, False),
        (condition("lt", [float("nan")]), False, False),
        (condition("gt", [0], metric="unknown"), False, True),
        (condition("no_value", None, metric="unknown"), True, True),
        (condition("no_value", None, metric="silent"), True, True),
        (condition("gt", [0], metric="silent", reducer="count"), True, False),
    ]
    rules_df = make_alert_rules({"conditions": [case[0] for case in cases]})
    results_df = alerts.evaluate_conditions(
        rules_df, *make_series_and_readings(load=[3], silent=[None]), through(10)
    )
    assert collect_rows(results_df.orderBy("position"), "firing", "no_data") == [
        case[1:] for case in cases
    ]


def test_rule_states_combine_conditions_left_to_right_and_respect_keep_state():
    always_true = condition("gt", [0])
    always_false = condition("lt", [0])
    rules_df = make_alert_rules(
        {
            "conditions": [
                always_true,
                {**always_false, "operator": "or"},
                {**always_false, "operator": "and"},
            ]
        },
        {"no_data_state": "keep_state"},
        {"conditions": [condition(metric=None)]},
        {"conditions": [condition(metric=None)], "error_state": "keep_state"},
        {"paused": True},
    )
    states_df = alerts.compute_rule_states(
        alerts.evaluate_conditions(
            rules_df, *make_series_and_readings(load=[..., 9, ...]), through(30)
        )
    )
    assert collect_column(states_df, "state", "alert_id", "tick") == [
        *("no_data", "ok", "no_data"),
        *("pending", "alerting", "alerting"),
        *["alerting"] * 3,
        *["pending"] * 3,
    ]


def test_invalid_rules_are_reported():
    invalid_conditions = [
        [],
        [condition(lookback_s=0)],
        [condition(reducer="mode")],
        [condition("within_range", [1])],
    ]
    rules_df = make_alert_rules(
        {},
        {"frequency": 0},
        *[{"conditions": conditions} for conditions in invalid_conditions]
    )
    assert collect_column(alerts.rejected_rules(rules_df), "problem") == [
        "the frequency is not positive",
        "there are no conditions",
        "a look-back is not positive",
        "a reducer is unknown",
        "an evaluator is unknown or lacks a parameter",
    ]


def test_every_unpaused_rule_is_evaluated_or_rejected(spark):
    data_dir = get_data_dir("sf0.01")
    rules_df = read_table(spark, data_dir, "alert_rules")
    rejected_ids = set(
        collect_column(alerting.rejected_alert_rules(spark, data_dir), "alert_id")
    )
    unpaused_ids = set(collect_column(rules_df.filter("NOT paused"), "alert_id"))
    assert (
        set(collect_column(alerts.get_active_conditions(rules_df), "alert_id"))
        == unpaused_ids - rejected_ids
    )


def test_history_handles_incremental_runs_overlaps_and_corrections(spark, tmp_path):
    history = AlertHistory(spark, str(tmp_path))
    rules_df = make_alert_rules({}, {"frequency": 0})
    inputs = make_series_and_readings(load=[1, 9, 9, 1])
    history.evaluate(rules_df, *inputs, through(20))
    history.evaluate(rules_df, *inputs, through(40, start=10))
    assert collect_rows(
        history.annotations().orderBy("tick"), "tick", "text", "notify"
    ) == [
        (at(10), "rule: pending -> ok", False),
        (at(20), "rule: ok -> alerting", True),
        (at(40), "rule: alerting -> ok", True),
    ]

    history.evaluate(
        rules_df, *make_series_and_readings(load=[1, 1, 9, 9]), through(40, start=10)
    )
    assert collect_rows(history.transitions().orderBy("tick"), "tick", "new_state") == [
        (at(10), "ok"),
        (at(30), "alerting"),
    ]
    assert collect_rows(history.states().orderBy("alert_id")) == [
        (0, "alerting", at(30)),
        (1, "pending", None),
    ]
    assert collect_column(history.rejected_rules(), "alert_id") == [1]


def test_sustained_interval_ends_on_false_condition_or_gap():
    conditions_df = (
        points([1, 1, 0, 1, 3, 1, 1, None, None, 1, 1])
        .dropna()
        .withColumn("holds", col("value") > 0)
    )
    intervals_df = alerts.find_sustained_intervals(
        conditions_df, ["series_id"], hold_seconds=20, max_gap=20 * SECOND
    )
    assert collect_rows(intervals_df) == [(1, at(30), at(50), at(60), 3)]


def test_build_regions_pairs_start_and_end_events():
    rows = [
        (1, 1, None),
        (2, 2, 0),
        (3, 3, 3),
        (4, 5, 3),
        (5, 4, 5),
        (6, 99, 5),
        (8, 6, 7),
    ]
    events_df = make_df("feed_id long, time_ms long, region_id long", rows).withColumn(
        "annotation_id", col("feed_id")
    )
    regions_df = annotations.build_regions(
        events_df, TimeRange(EPOCH, EPOCH + 8 * MILLISECOND, "both")
    )
    assert collect_rows(regions_df.orderBy("feed_id")) == [
        (1, 1, None),
        (2, 2, None),
        (3, 3, 5),
        (5, 4, 7),
        (8, 1, 6),
    ]


def test_deduplication_gives_panel_alerts_lowest_priority():
    rows = [
        (1, 7, "panel-alert"),
        (2, 7, None),
        (3, 7, None),
        (4, None, None),
        (5, None, None),
        (6, 8, "panel-alert"),
    ]
    events_df = make_df("feed_id long, annotation_id long, event_type string", rows)
    assert collect_column(
        annotations.deduplicate_events(events_df), "feed_id", "feed_id"
    ) == [2, 4, 5, 6]
