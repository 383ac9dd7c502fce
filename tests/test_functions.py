"""Edge-case tests for column expressions."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import at, collect_column, make_df, collect_rows, settings
from tidemill.functions import labels, numbers, times
from tidemill.functions.geo import geohash
from tidemill.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    TimeRange,
    utc,
)


def evaluate_expression(expression, values, data_type="double"):
    return collect_column(
        make_df(f"value {data_type}", [(value,) for value in values]), expression
    )


@pytest.mark.parametrize(
    ("call", "values", "expected"),
    [
        (("round", 5), [2.5, -2.5, 2.4, 1e300, None], [5, 0, 0, 1e300, None]),
        (("floor",), [1.5, -0.5, 2.0], [1, -1, 2]),
        (("ceil",), [1.5, -0.5, 2.0], [2, 0, 2]),
        (("invert",), [4, 0], [0.25, None]),
        (("square_root",), [9, -1], [3, None]),
        (("power", 0.5), [9, -1], [3, None]),
        (("log", 2), [8, 0, -1], [3, None, None]),
        (("ln",), [1, 0, -1], [0, -math.inf, math.nan]),
        (("clamp_min", 0), [-1, 1, None], [0, 1, None]),
        (("clamp_max", 0), [-1, 1, None], [-1, 0, None]),
        (("scale_to_seconds", MINUTE, 1), [120], [2]),
        (("default", 7.0), [1, None], [1, 7]),
        (("is_non_null",), [0, None], [1, 0]),
        (("negate",), [3], [-3]),
    ],
)
def test_value_transforms(call, values, expected):
    assert evaluate_expression(
        numbers.apply_math("value", *call), values
    ) == pytest.approx(expected, nan_ok=True)


def test_non_finite_values_become_null():
    assert evaluate_expression(
        numbers.finite_or_null("value"), [1.5, math.nan, math.inf, -math.inf]
    ) == [1.5, None, None, None]


@pytest.mark.parametrize(
    ("length", "step"),
    [
        (5 * MINUTE, 200 * MILLISECOND),
        (15 * MINUTE, 500 * MILLISECOND),
        (30 * MINUTE, SECOND),
        (HOUR, 2 * SECOND),
        (1500 * 90 * SECOND, MINUTE),
        (1500 * DAY, 12 * HOUR),
        (1500 * 8 * DAY, 7 * DAY),
        (1500 * 42 * DAY, 365 * DAY),
    ],
)
def test_auto_step(length, step):
    assert times.auto_step(TimeRange(at(0), at(0) + length)) == step


def test_auto_step_respects_min_step():
    assert (
        times.auto_step(TimeRange(at(0), at(60)), min_step=15 * SECOND) == 15 * SECOND
    )


@pytest.mark.parametrize(
    ("closed", "inside"),
    [("left", [0, 1]), ("right", [1, 2]), ("both", [0, 1, 2]), ("neither", [1])],
)
def test_time_range_boundaries(closed, inside):
    rows = [
        (second, at(second), int(at(second).timestamp()), date(2018, 1, 19))
        for second in range(-1, 4)
    ]
    df = make_df("second int, ts timestamp, epoch long, day date", rows)
    time_range = TimeRange(at(0), at(2), closed)
    assert (
        collect_column(df.filter(time_range.contains("ts", "day")), "second") == inside
    )
    assert (
        collect_column(df.filter(time_range.contains_epoch("epoch", SECOND)), "second")
        == inside
    )


def test_epoch_units_are_inferred_from_magnitude():
    epochs = [1521118800, 1521118800123, 1521118800123999999, 10**10, 5]
    assert evaluate_expression(times.epoch_millis("value"), epochs, "long") == [
        1521118800000,
        *[1521118800123] * 2,
        10**10,
        5,
    ]


def test_calendar_arithmetic_ignores_session_time_zone(spark):
    ts = lit(utc(2018, 3, 31, 2, 7, 30))
    cases = [
        (times.shift_time(ts, -1, "month"), utc(2018, 2, 28, 2, 7, 30)),
        (times.snap_time(ts, "week"), utc(2018, 3, 26)),
        (times.snap_time(ts, "year", to_end=True), utc(2019, 1, 1) - MILLISECOND),
        (times.nearest_time(ts, 15 * MINUTE), utc(2018, 3, 31, 2, 15)),
        (
            times.floor_time(lit(utc(1970, 1, 1) - timedelta(microseconds=1)), HOUR),
            utc(1969, 12, 31, 23),
        ),
        (times.calendar_field(ts, "day_of_week"), 6),
        (times.format_iso_time(ts), "2018-03-31T02:07:30+00:00"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert collect_rows(spark.range(1), *[column for column, _ in cases]) == [
            tuple(value for _, value in cases)
        ]


def test_geohash():
    coordinates = [
        (57.64911, 10.40744),
        (0, 0),
        (90, 180),
        (-90, -180),
        (91, 0),
        (math.nan, 0),
        (None, 0),
    ]
    geohashes = collect_column(
        make_df("lat double, lon double", coordinates), geohash("lat", "lon", 6)
    )
    assert geohashes == ["u4pruy", "s00000", "zzzzzz", "000000", None, None, None]


def test_name_and_tag_expressions():
    series_df = make_df(
        "name string, tags map<string,string>",
        [("app.web01.cpu", {"host": "Web:80", "env": "", "n": "2"})],
    )
    cases = [
        (labels.name_matches_glob("app.{web,db}??.*"), True),
        (labels.name_matches_glob("app.*"), False),
        (labels.build_name(-1, "host"), "cpu.Web:80"),
        (labels.drop_name_segments(1), "app.cpu"),
        (labels.name_slice(1), "web01.cpu"),
        (labels.name_slice(0, 2), "app.web01"),
        (labels.tag_condition("n", "<", 10), True),
        (labels.tag_condition("host", "!~", "^db"), True),
        (labels.tag_condition("zone", "!=", "a"), None),
        (labels.tag_like("host", "w*0", ignore_case=True), True),
        (labels.tag_like("host", "w*0"), False),
        (labels.tag_key(only=["n"]), '[{"key":"n","value":"2"}]'),
        (labels.replace_tag("port", "$1", "host", ".*:([0-9]+)")["port"], "80"),
        (labels.replace_tag("n", "$1", "host", "([0-9]+)")["n"], "2"),
        (labels.render_template("{{ host }} {{env}} {{zone}}"), "Web:80 env zone"),
        (labels.render_template("{{zone}}", keep_unknown=True), "{{zone}}"),
        (labels.render_alias("[[tag_n]][[2]] [[tag_x]]"), "2cpu [[tag_x]]"),
        (
            labels.render_alias("$m $1 $col $tag_n $tag_x $other", "mean"),
            "app.web01.cpu web01 mean 2 $tag_x $other",
        ),
    ]
    assert collect_rows(series_df, *[column for column, _ in cases]) == [
        tuple(value for _, value in cases)
    ]


def test_natural_sort_compares_numbers_by_value():
    names = ["node", "node2", "node2a", "node010", "node11", "nodes"]
    reversed_df = make_df("name string", [(name,) for name in reversed(names)])
    assert (
        collect_column(reversed_df.orderBy(labels.natural_sort_key("name")), "name")
        == names
    )
