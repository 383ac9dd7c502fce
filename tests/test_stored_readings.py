"""Tests that batches of readings are partitioned by hour and shuffled only to avoid writing many small files."""

import pytest
from pyspark.sql.functions import col, floor, timestamp_seconds, when

from tests.support import at, make_df, collect_rows, measure_shuffle
from tests.test_alerts import through
from tidemill.sources.tables import SCHEMAS
from tidemill.streaming.metrics import HourlyReadingsTable


def make_readings(spark, offset_seconds, count):
    """Generate readings in four partitions, timestamped by ``offset_seconds``, an expression over the row ID."""
    ts = timestamp_seconds(floor(offset_seconds) + int(at(0).timestamp()))
    df = spark.range(count, numPartitions=4).select(
        "id", col("id") % 7, ts, col("id").cast("double")
    )
    return df.toDF("point_id", "series_id", "ts", "value")


def test_time_ordered_readings_are_written_without_shuffle(spark, tmp_path):
    table = HourlyReadingsTable(spark, str(tmp_path))
    count = 288_000
    row_id = col("id")
    delay_seconds = when((row_id % 100 == 0) & (row_id >= 36_000), 3600).otherwise(0)
    readings_df = make_readings(spark, row_id / 10 - delay_seconds, count)
    edge_cases_df = make_df(
        SCHEMAS["metric_points"],
        [(0, 0, at(0), 0.0), (-1, None, at(5), None), (-2, 1, None, 1.0)],
    ).coalesce(1)
    batch_df = readings_df.union(edge_cases_df)

    assert measure_shuffle(spark, lambda: table.append(batch_df, 0)).rows < 100
    table.append(batch_df, 0)
    assert (
        table.read_batch(0).count() == count + 3
        and batch_df.exceptAll(table.read_batch(0)).isEmpty()
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(("hours", "count"), [(3, 1200), (70, 2_800_000)])
def test_small_or_unordered_batches_write_one_file_per_hour(
    spark, tmp_path, hours, count
):
    table = HourlyReadingsTable(spark, str(tmp_path))
    table.append(make_readings(spark, col("id") % hours * 3600, count), 0)
    assert len(table.read_batch(0).inputFiles()) == hours
    assert table.read(through(100)).count() == count // hours


def test_empty_batch_writes_no_rows(spark, tmp_path):
    table = HourlyReadingsTable(spark, str(tmp_path))
    table.append(make_df(SCHEMAS["metric_points"], []), 0)
    assert collect_rows(table.read_batch(0)) == []
