"""Generate randomly corrupted copies of the test tables. All edge-case strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidemill.sources.tables import SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    '"',
    "end\\",
    "x;y",
    "\t",
    "naïve😀",
    "null",
    "NULL",
    "#",
    "a.b",
    "a:b",
    "%",
    "\r",
    "x\r\ny",
]
EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.5,
    1.0,
    8.0,
    25.0,
    100.0,
]
EDGE_CASE_TIME_OFFSETS = [
    timedelta(microseconds=1),
    timedelta(days=3),
    timedelta(days=-20_000),
]

ROW_ID_COLUMNS = {
    "line_id",
    "report_id",
    "log_id",
    "feedback_id",
    "point_id",
    "feed_id",
    "attempt_id",
    "series_id",
    "alert_id",
}
NON_NULL_COLUMNS = set(
    "dataset line business_date site_id client_id puid ts name frequency org_id paused epoch dag_id task_id "
    "execution_date logged_at".split()
)


def write_corrupted_copy(
    source_dir: str, target_dir: Path, corruption_rate: float = 0.04
) -> str:
    """Copy each table to two files in random row order, with nulls or edge cases in about ``corruption_rate`` of cells."""
    rng = random.Random(1)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name != "model_weights":
            rows = [
                _corrupt_record(row, table.schema, corruption_rate, rng)
                for row in table.to_pylist()
            ]
            table = pa.Table.from_pylist(rng.sample(rows, len(rows)), table.schema)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(table.slice(0, len(table) // 2), table_dir / "first.parquet")
        pq.write_table(table.slice(len(table) // 2), table_dir / "second.parquet")
    return str(target_dir)


def _corrupt_record(
    record: dict, fields, corruption_rate: float, rng: random.Random
) -> dict:
    corrupted = dict(record)
    for field in fields:
        if (
            field.name not in ROW_ID_COLUMNS
            and record[field.name] is not None
            and rng.random() < corruption_rate
        ):
            set_null = field.name not in NON_NULL_COLUMNS and rng.random() < 0.3
            corrupted[field.name] = (
                None
                if set_null
                else _pick_edge_case_value(record[field.name], field.type, rng)
            )
    return corrupted


def _pick_edge_case_value(value, data_type: pa.DataType, rng: random.Random):
    if pa.types.is_string(data_type):
        return rng.choice(["", value or ""]) + rng.choice(EDGE_CASE_STRINGS)
    if pa.types.is_floating(data_type):
        return rng.choice(EDGE_CASE_NUMBERS)
    if pa.types.is_integer(data_type):
        return rng.choice([0, -1, 777])
    if pa.types.is_temporal(data_type):
        return value + rng.choice(EDGE_CASE_TIME_OFFSETS)
    if pa.types.is_struct(data_type):
        return _corrupt_record(value, data_type, 0.5, rng)
    if pa.types.is_map(data_type):
        return [
            (
                key,
                rng.choice(
                    [item, None, _pick_edge_case_value(item, data_type.item_type, rng)]
                ),
            )
            for key, item in value
        ]
    if pa.types.is_list(data_type):
        return rng.choice([[], [None, *value], value * 2])
    return value
