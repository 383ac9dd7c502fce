"""Tests for file, table and database I/O: round trips, validation and crash safety. Edge-case strings are synthetic."""

import base64
import bz2
import gzip
import json
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import at, collect_column, make_df, points, collect_rows, settings
from tidemill import storage
from tidemill.functions.times import HOUR
from tidemill.jobs import rollups
from tidemill.sources.folders import list_files, sync_folder
from tidemill.sources.panel_csv import export_panels, read_panels

EDGE_CASE_STRINGS = [
    " outer ",
    'say "hi", twice',
    "back\\",
    "lone\rreturn",
    "\r",
    "tab\t",
    "#hash",
    "naïve 😀",
]


def test_materialize_truncates_lineage_using_shared_storage(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert all(
        storage.get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_column(materialized_df, "id", "id") == [0, 1, 2]


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = storage.create_scratch_folder(spark, "outer")
    with storage.scratch_scope():
        inner_dir = storage.create_scratch_folder(spark, "inner")
    assert storage.exists(spark, outer_dir) and not storage.exists(spark, inner_dir)


def make_play_csv(header, *days):
    return "\n".join(
        [",".join(header), *[f",h,,,end,,,,{day} 10:00:00" for day in days], ""]
    ).encode()


def test_reloading_a_day_overwrites_only_its_segment(tmp_path):
    events_df = make_df(
        "ts timestamp, kind string", [(at(0), "a"), (at(1), "a"), (at(86400), "a")]
    )
    rollups.load_rollup(events_df, str(tmp_path), HOUR, ["kind"])
    rollup_df = rollups.load_rollup(events_df.limit(1), str(tmp_path), HOUR, ["kind"])
    assert collect_rows(rollup_df.orderBy("segment"), "segment", "row_count") == [
        (date(2018, 1, 19), 1),
        (date(2018, 1, 20), 1),
    ]


def raise_error_when(condition, column_name):
    return when(condition, raise_error("stopped")).otherwise(col(column_name))


def test_panels_are_exported_with_their_own_columns(spark, tmp_path):
    series_rows = [(1, "a", 'x;"y"'), (2, "", "z"), (3, "a", "w"), (9, "a", "v")]
    series_df = make_df("series_id long, panel string, title string", series_rows)
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": 2,
        },
    ):
        export_panels(
            points([0.1, None, 3, 4], [1e-7], [2], step=0.0004),
            series_df,
            str(tmp_path),
            "HH:mm:ss.SSS",
            True,
        )

    file_lines = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("files/panel_id=1/*/part-*"))
    ]
    assert [lines[:2] for lines in file_lines] == [["sep=;", 'Time;"x;""y""";w']] * 2
    assert [line for lines in file_lines for line in lines[2:]] == [
        "00:00:00.000;0.1;2.0",
        "00:00:00.000;null;null",
        "00:00:00.000;3.0;null",
        "00:00:00.001;4.0;null",
    ]
    cells_df = read_panels(spark, str(tmp_path))
    assert cells_df.count() == 9
    assert collect_rows(
        cells_df.filter("value < 3").orderBy("value"),
        "panel",
        "position",
        "series",
        "value",
    ) == [
        ("", 1, "z", 1e-7),
        ("a", 1, 'x;"y"', 0.1),
        ("a", 2, "w", 2),
    ]


def test_file_listing_is_paginated(spark, tmp_path):
    for size in range(5):
        (tmp_path / f"{size}.log").write_bytes(bytes(size))
    listing_df = list_files(spark, str(tmp_path), page_size=2)
    assert len(listing_df.inputFiles()) == 3 and sorted(collect_rows(listing_df)) == [
        (f"{size}.log", size) for size in range(5)
    ]


def test_sync_copies_each_completed_file_once(spark, tmp_path):
    source = tmp_path / "source"
    destination = tmp_path / "destination"
    source.mkdir()
    contents = {
        "a.log.gz": gzip.compress(b"payload"),
        "b.log._COPYING_": b"partial",
        "c.log": b"",
        "notes.txt": b"other",
    }
    for name, content in contents.items():
        (source / name).write_bytes(content)

    def run_sync():
        return collect_column(
            sync_folder(spark, str(source), str(destination), 1, r"\.log"),
            "action",
            "file_name",
        )

    assert run_sync() == ["copied", "in_flight", "too_small", "ignored"]
    assert run_sync() == ["present", "in_flight", "too_small", "ignored"]
    assert {path.name: path.read_bytes() for path in destination.iterdir()} == {
        "a.log.gz": contents["a.log.gz"]
    }
