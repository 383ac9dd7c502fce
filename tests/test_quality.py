"""Tests for data quality checks, table profiling and evaluation metrics."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from tests.support import collect_column, get_data_dir, make_df, collect_rows, run_sql
from tidemill.operators import quality
from tidemill.operators.quality import Check, ChecksFailed
from tidemill.plans import operations, operations_sql


def test_checks_evaluate_truthiness_and_tolerance():
    df = make_df("number int, text string", [(10, ""), (11, "7")])
    cases = {
        "within": (Check(F.min("number"), 5, tolerance=1), True),
        "beyond": (Check(F.max("number"), 5, tolerance=1), False),
        "numeric text": (Check(F.max("text"), 7), True),
        "empty text": (Check(F.min("text")), False),
        "false": (Check(bool_and(col("number") > 10)), False),
        "no value": (Check(F.max(when(col("number") > 99, 1))), False),
    }
    results_df = quality.run_checks(
        df, {name: check for name, (check, _) in cases.items()}
    )
    assert dict(collect_rows(results_df, "check_name", "passed")) == {
        name: passed for name, (_, passed) in cases.items()
    }
    quality.require_passed(results_df.where("passed"), "check_name")


def test_error_message_lists_failed_checks(spark):
    with pytest.raises(ChecksFailed, match=r"reports \(\d+ rows\), revenue"):
        operations.week_over_week_check(spark, get_data_dir("sf0.001"), fail=True)
    with pytest.raises(ChecksFailed, match="days_2017"):
        operations.table_checks(spark, get_data_dir("sf0.01"), fail=True)


@pytest.mark.parametrize("ignore_zero", [False, True])
def test_zero_baseline_passes_ratio_check_only_with_ignore_zero(ignore_zero):
    df = make_df(
        "day date, amount int",
        [
            (date(2017, 1, day), amount)
            for day, amount in ((1, 0), (8, 2), (15, 4), (22, 5))
        ],
    )
    results_df = quality.compare_with_earlier(
        df, "day", {"total": (F.sum("amount"), 2)}, ignore_zero=ignore_zero
    )
    assert collect_column(results_df, "passed", "day") == [
        False,
        ignore_zero,
        False,
        True,
    ]


def test_nearest_date_prefers_earlier_date_on_tie():
    df = make_df(
        "site int, day date",
        [(1, date(2017, 4, day)) for day in (24, 25, 26, 26, 28, 29)],
    )
    availability_df = quality.date_availability(
        df, "day", date(2017, 4, 27), date(2017, 4, 30), ["site"]
    )
    days = collect_rows(
        availability_df.orderBy("expected_date"),
        *map(F.day, ["date_before", "date_after", "nearest_date"])
    )
    assert days == [(26, 28, 26), (28, 28, 28), (29, 29, 29), (29, None, 29)]


def test_profile_is_exact_except_for_approximate_distinct_counts(spark):
    data_dir = get_data_dir("sf0.01")
    keys = ["ds", "col", "metric"]
    actual = (
        operations.table_profile(spark, data_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    exact = (
        run_sql(operations_sql.EXACT_PROFILE, data_dir)
        .to_pandas()
        .set_index(keys)
        .sort_index()["value"]
    )
    assert actual.index.equals(exact.index)
    is_approximate = actual.index.get_level_values("metric") == "approx_distinct"
    np.testing.assert_allclose(actual["value"], exact.where(~is_approximate))
    np.testing.assert_allclose(
        actual["estimate"], exact.where(is_approximate), rtol=0.05
    )
