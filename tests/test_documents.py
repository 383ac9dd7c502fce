"""Tests for document aggregations, including error bounds for approximate aggregations."""

import numpy as np
from pyspark.sql.functions import avg

from tests.support import at, get_data_dir, make_df, collect_rows, run_sql
from tidemill.functions.times import SECOND, TimeRange
from tidemill.operators.documents import (
    TermsAggregation,
    date_histogram,
    flatten_json,
    flatten_structs,
    top_terms,
)
from tidemill.plans import documents, documents_sql


def test_flatten_json_handles_arbitrary_structure():
    json_strings = [
        '{"a": {"b": 1, "c": {}}, "a.b": [1, [2]], "k": {"gone": 1}, "k": "\\u00e9", "t": true, "n": null}',
        *("{}", "[1]", '{"a": NaN}', '{"a": 1} x', None),
    ]
    flattened_df = flatten_json(
        make_df("id int, text string", enumerate(json_strings)), "text", ["id"]
    )
    assert sorted(collect_rows(flattened_df)) == [
        (0, "a.b", "array", None, 2),
        (0, "a.c", "object", None, None),
        (0, "k", "string", "é", None),
        (0, "n", "null", None, None),
        (0, "t", "boolean", "true", None),
    ]


def test_flatten_json_handles_deeply_nested_documents():
    def make_nested_json(depth: int, leaf_json: str) -> str:
        arrays = "[" * depth + "]" * depth
        objects = '{"a":' * depth + leaf_json + "}" * depth
        return '{"top": "{[", "list": ' + arrays + ', "a":' + objects + "}"

    malformed = [
        make_nested_json(50_000, "NaN"),
        make_nested_json(50_000, "[1}"),
        make_nested_json(50_000, "1") + "}",
    ]
    json_strings = [
        make_nested_json(3000, "1"),
        make_nested_json(50_000, "1"),
        *malformed,
    ]
    assert sorted(
        collect_rows(
            flatten_json(
                make_df("id int, text string", enumerate(json_strings)), "text", ["id"]
            )
        )
    ) == [
        (doc_id, *leaf)
        for doc_id, depth in enumerate([3000, 50_000])
        for leaf in [
            ("a" + ".a" * depth, "number", None, 1),
            ("list", "array", None, 1),
            ("top", "string", "{[", None),
        ]
    ]


def test_top_terms_handles_missing_values_size_limit_and_metric_ordering():
    rows = [
        ("b", 1.0),
        ("b", 2.0),
        (None, 9.0),
        ("none", 7.0),
        ("a", 99.0),
        *[(f"t{n:03}", 0.0) for n in range(600)],
    ]
    events_df = make_df("kind string, latency double", rows)
    terms = collect_rows(
        top_terms(events_df, TermsAggregation("kind", size=0, missing="none")).orderBy(
            "place"
        ),
        "kind",
        "doc_count",
    )
    assert len(terms) == 500 and terms[:3] == [("b", 2), ("none", 2), ("a", 1)]
    latency_agg = TermsAggregation(
        "kind", size=1, order_by=avg("latency"), min_count=2, missing="none"
    )
    assert collect_rows(top_terms(events_df, latency_agg)) == [("none", 2, 8, 1)]


def test_date_histogram_drops_buckets_below_min_count():
    events_df = make_df(
        "ts timestamp", [(at(0),), (at(5),), (at(5.5),), (None,), (None,)]
    )
    assert collect_rows(date_histogram(events_df, None, SECOND, {}, min_count=2)) == [
        (at(5), 2)
    ]


def test_flatten_structs_preserves_arrays():
    nested_df = make_df(
        "top int, deeper struct<list: array<int>, deeper: struct<leaf: string>>",
        [(1, ([2], ("x",)))],
    )
    assert flatten_structs(nested_df).first().asDict() == {
        "top": 1,
        "deeper.list": [2],
        "deeper.deeper.leaf": "x",
    }


def test_date_histogram_trims_edges_only_if_buckets_remain():
    events_df = make_df("kind int, ts timestamp", [(1, at(1))])
    time_range = TimeRange(at(0), at(4))
    histograms = [
        date_histogram(events_df, time_range, SECOND, {}, ["kind"], trim).orderBy(
            "bucket"
        )
        for trim in (1, 2)
    ]
    assert [collect_rows(df, "doc_count") for df in histograms] == [
        [(1,), (0,)],
        [(0,), (1,), (0,), (0,)],
    ]


def test_approximate_percentile_rank_error_is_within_one_percent(spark):
    data_dir = get_data_dir("sf0.1")
    sql = f"""
        WITH {documents_sql.REQUESTS}
        SELECT client_id, ts::DATE AS log_day, list(latency_ms) AS latencies
        FROM requests WHERE latency_ms IS NOT NULL GROUP BY ALL"""
    latencies = {
        (row["client_id"], row["log_day"]): np.array(row["latencies"])
        for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = documents.latency_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(latencies)
    for row in estimates:
        values = latencies[row.client_id, row.log_day]
        assert row.value_count == len(values)
        for percentile in (25, 50, 75, 95, 99):
            assert (values < row[f"p{percentile}"]).sum() <= (
                percentile + 1
            ) / 100 * len(values) + 1
            assert (values <= row[f"p{percentile}"]).sum() >= (
                percentile - 1
            ) / 100 * len(values) - 1


def test_approximate_viewer_counts_are_within_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    sql = """
        SELECT vid, count(*) AS event_count, count(DISTINCT hid) AS viewers
        FROM play_events WHERE vid IS NOT NULL AND hid IS NOT NULL GROUP BY ALL ORDER BY vid"""
    exact_df = run_sql(sql, data_dir).to_pandas()
    approx_df = (
        documents.unique_viewers_approx(spark, data_dir).orderBy("vid").toPandas()
    )
    assert approx_df[["vid", "event_count"]].equals(exact_df[["vid", "event_count"]])
    assert (
        (approx_df["viewers"] - exact_df["viewers"]).abs()
        <= np.maximum(2, 0.05 * exact_df["viewers"])
    ).all()
