"""End-to-end tests for the CLI commands, using small input files."""

import json

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from tests.support import get_data_dir
from tidemill.cli import main
from tidemill.operators.quality import ChecksFailed
from tidemill.plans.inputs import SERVED_GRAPH


def table(name):
    return pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")


def read_output_lines(output_dir):
    return sorted(
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    )


def write_json_file(path, content):
    path.write_text(json.dumps(content))
    return str(path)


def test_forecast(tmp_path, capsys):
    csv.write_csv(table("daily_revenue"), tmp_path / "revenue.csv")
    config_path = write_json_file(
        tmp_path / "model.json",
        {"steps": 7, "encoder_width": 4, "decoder_width": 4, "epochs": 1},
    )
    main(
        [
            "forecast",
            f"{tmp_path}/revenue.csv",
            f"{tmp_path}/out",
            "--config",
            config_path,
        ]
    )
    assert "max_ape" in capsys.readouterr().out


def test_alerts(tmp_path, capsys):
    main(
        [
            "alerts",
            get_data_dir("sf0.001"),
            str(tmp_path),
            "2018-01-19",
            "2018-01-19T06:00+00:00",
        ]
    )
    assert "ok" in capsys.readouterr().out and (tmp_path / "annotations").exists()


def test_answer_writes_invalid_requests_to_separate_partition(tmp_path):
    main(
        [
            "answer",
            get_data_dir("sf0.001"),
            write_json_file(tmp_path / "graph.json", SERVED_GRAPH),
            f"{tmp_path}/out",
        ]
    )
    assert {"outcome=scored", "outcome=unusable"} <= {
        path.name for path in (tmp_path / "out").iterdir()
    }


def test_sync_then_load(tmp_path):
    (tmp_path / "incoming").mkdir()
    csv.write_csv(table("play_events"), tmp_path / "incoming" / "plays.csv")
    main(["sync", f"{tmp_path}/incoming", f"{tmp_path}/landed"])
    main(
        [
            "load-plays",
            f"{tmp_path}/landed/*.csv",
            f"{tmp_path}/table",
            "--day",
            "2018-01-10",
        ]
    )
    assert [path.name for path in tmp_path.glob("table/ds=*")] == ["ds=2018-01-10"]


def test_query_writes_output_and_raises_on_failed_checks(tmp_path):
    command = [
        "query",
        get_data_dir("sf0.001"),
        "operations.week_over_week_check",
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(ChecksFailed):
        main([*command, "--fail-by", "metric"])
    assert "passed" in pq.read_table(tmp_path / "out").column_names
    with pytest.raises(SystemExit):
        main(["query", get_data_dir("sf0.001"), "operations.unknown"])
