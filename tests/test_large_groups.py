"""Tests that sliced scans and order statistics split skewed groups and still match reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lag, last, lit, row_number, when

from tests.support import (
    assert_same_table,
    collect_column,
    make_df,
    collect_rows,
    settings,
)
from tidemill.operators import ordered, relational
from tidemill.operators.statistics import (
    MAX_GROUP_ROWS_SETTING,
    Percentile,
    split_by_group_size,
    summarize,
)


@pytest.fixture(scope="module")
def records():
    """Return skewed rows: a hot key with a null run longer than a slice, a null key, and a key with only null values."""
    rng = random.Random(7)
    keys = ["hot"] * 300 + [None] * 60 + list("abbccc")
    rows = [
        (key, index, rng.choice([None, -0.0, *range(-3, 9)]))
        for index, key in enumerate(keys)
    ]
    rows = [
        (key, index, None if 100 < index < 220 else value) for key, index, value in rows
    ] + [("void", 0, None)]
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="module")
def skewed(records):
    return make_df("key string, ts long, value double", records)


def test_skewed_group_is_split_into_balanced_slices(skewed):
    slice_sizes = collect_column(
        ordered.order_groups(skewed, ["key"], ["ts"])
        .sliced.groupBy("key", ordered.SLICE)
        .count(),
        "count",
    )
    assert max(slice_sizes) < 60


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("backward", [False, True])
def test_scans_match_native_window_functions(skewed, keys, backward):
    order_by = ["ts", "key"]
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if backward else asc, order_by)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "total": (
            ordered.running_sum("value", backward=backward),
            F.sum("value").over(window),
        ),
        "earlier": (
            ordered.running_sum("value", False, backward),
            F.sum("value").over(preceding_window),
        ),
        "low": (ordered.running_min("value", backward), F.min("value").over(window)),
        "high": (ordered.running_max("value", backward), F.max("value").over(window)),
        "lagged": (ordered.previous("value", backward), lag("value").over(window)),
        "known": (
            ordered.last_non_null("value", backward=backward),
            last("value", True).over(window),
        ),
        "known_before": (
            ordered.last_non_null("value", False, backward),
            last("value", True).over(preceding_window),
        ),
        "whole": (
            ordered.group_sum("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
    }
    scanned = ordered.order_groups(skewed, keys, order_by).scan(
        **{name: scan for name, (scan, _) in cases.items()}
    )
    expected_df = skewed.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )
    assert_same_table(scanned.rows.toArrow(), expected_df.toArrow())


def test_row_numbers_follow_descending_order(skewed):
    expected_df = skewed.withColumn(
        "n",
        row_number().over(Window.partitionBy("key").orderBy(desc("ts"))).cast("long"),
    )
    assert_same_table(
        ordered.numbered(skewed, ["key"], [desc("ts")], "n").toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize("reach", [0, 3, 120])
def test_look_back_spans_any_number_of_slices(skewed, reach):
    def build_columns(window):
        return {
            "total": F.sum("value").over(window.rowsBetween(-reach, 0)),
            "far": lag("value", reach).over(window),
        }

    actual_df = (
        ordered.order_groups(skewed, ["key"], ["ts"])
        .look_back(reach, "value", build_columns)
        .rows
    )
    assert_same_table(
        actual_df.toArrow(),
        skewed.withColumns(
            build_columns(Window.partitionBy("key").orderBy("ts"))
        ).toArrow(),
    )


@pytest.mark.parametrize("limit", [0, 10, 1000])
def test_statistics_are_exact_for_any_size_limit(spark, records, skewed, limit):
    statistics = {
        "rows": "count",
        "median": "median",
        "p95": Percentile(95),
        "p25": Percentile(25, interpolate=False),
        "mode": "mode",
        "distinct": "distinct",
    }
    with settings(spark, {MAX_GROUP_ROWS_SETTING: limit}):
        stats_by_key = {
            key: group_stats
            for key, *group_stats in collect_rows(
                summarize(skewed, ["key"], statistics)
            )
        }
    assert stats_by_key.pop("void") == [1, None, None, None, None, 0]
    for key, group_stats in stats_by_key.items():
        group = [value for record_key, _, value in records if record_key == key]
        values = sorted(value for value in group if value is not None)
        quantiles = [
            np.median(values),
            np.percentile(values, 95),
            np.percentile(values, 25, method="inverted_cdf"),
        ]
        assert group_stats == pytest.approx(
            [len(group), *quantiles, max(values, key=values.count), len(set(values))]
        )


def test_split_by_group_size_separates_small_and_large_groups(spark, skewed):
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 10}):
        small_df, large_df = split_by_group_size(skewed, ["key"])
    assert (
        set(collect_column(small_df, "key")),
        set(collect_column(large_df, "key")),
    ) == ({"a", "b", "c", "void"}, {"hot", None})


def test_unknown_statistics_are_rejected(skewed):
    with pytest.raises(ValueError, match="unknown statistic 'middle'"):
        summarize(skewed, ["key"], {"figure": "middle"})


def test_top_rows_are_unchanged_above_window_group_limit_threshold(spark, skewed):
    expected = relational.top_rows(skewed, ["key"], [desc("ts")], 4).toArrow()
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 2}):
        assert_same_table(
            relational.top_rows(skewed, ["key"], [desc("ts")], 4).toArrow(), expected
        )


def test_skew_join_is_applied_even_when_grouping_by_join_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"), "id"
    )
    lookup_df = spark.range(60_000).select(col("id").alias("key"), lit(1).alias("fact"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            relational.lookup_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum("id"))
        )
        totals_df.toArrow()
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("excess", "strategy"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, tmp_path, excess, strategy
):
    spark.range(10).write.parquet(f"{tmp_path}/table")
    max_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob("table/part-*")) - excess
    )
    lookup_df = relational.as_lookup_table(
        spark.read.parquet(f"{tmp_path}/table"), max_bytes
    )
    joined_df = relational.lookup_join(spark.range(3), lookup_df, ["id"])
    assert (
        strategy in joined_df._jdf.queryExecution().executedPlan().toString()
        and joined_df.count() == 3
    )


def test_latest_rows_returns_entire_latest_row_including_nulls():
    df = make_df(
        "key string, version int, note string",
        [("a", 1, "old"), ("a", 2, None), (None, 1, "alone")],
    )
    assert set(collect_rows(relational.latest_rows(df, ["key"], "version"))) == {
        ("a", 2, None),
        (None, 1, "alone"),
    }


def test_explode_range_handles_long_and_empty_ranges():
    ranges_df = make_df("first long, last long", [(5, 30_000), (9, 9), (3, 2)])
    exploded_df = relational.explode_range(
        ranges_df, "step", col("first"), col("last"), 3
    )
    assert collect_column(exploded_df, "step", "first", "step") == [
        *range(5, 30_001, 3),
        9,
    ]


def test_get_sorted_page(spark):
    assert collect_column(
        relational.get_sorted_page(spark.range(10), [desc("id")], page=2, page_size=4),
        "id",
    ) == [5, 4, 3, 2]
