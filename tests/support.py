"""Shared test helpers for Spark sessions, test data, and comparing results against DuckDB."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.functions.times import SECOND, utc
from tidemill.session import build_session
from tidemill.sources.tables import SCHEMAS

ORIGIN = utc(2018, 1, 19)
POINT_SCHEMA = "series_id long, ts timestamp, value double"


@cache
def local_session() -> SparkSession:
    """Return a local session that keeps even tiny datasets in several partitions, so groups span multiple slices."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # The optimising JIT compiler and large memory pages are not worth their overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tidemill-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the test tables sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and return the total shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``ORIGIN``."""
    return ORIGIN + seconds * SECOND


def make_df(schema: str, rows: Iterable[Sequence | Mapping]) -> DataFrame:
    """Create a DataFrame in the test session from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return local_session().createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def points(*series: Sequence[float | None], step: float = 10) -> DataFrame:
    """Create a DataFrame with one series per sequence, with IDs starting at 1 and points ``step`` seconds apart."""
    rows = [
        (series_id, at(index * step), value)
        for series_id, values in enumerate(series, 1)
        for index, value in enumerate(values)
    ]
    return make_df(POINT_SCHEMA, rows)


def collect_column(df: DataFrame, column: Column | str, *order_by: str) -> list:
    """Collect one column as a list, optionally sorted by the ``order_by`` columns."""
    return [
        value
        for (value,) in collect_rows(df.orderBy(*order_by) if order_by else df, column)
    ]


def collect_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting ``columns``. Row order is preserved and timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=2e-8,
                atol=1e-9,
                err_msg=name,
            )
        else:
            diff_index = pc.index(pc.not_equal(actual_col, expected_col), True).as_py()
            assert (
                diff_index < 0
            ), f"{name}: {actual.slice(diff_index, 1).to_pylist()} != {expected.slice(diff_index, 1).to_pylist()}"


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
