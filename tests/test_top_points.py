"""Tests that daily extremes per series are computed in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from tests.support import at, make_df, collect_rows
from tidemill.plans import series_windows
from tidemill.sources.tables import SCHEMAS


def test_partition_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    readings = [
        (24 * key + hour, key, at(3600 * hour), hour % 7)
        for key in range(200)
        for hour in range(24)
    ]
    make_df(SCHEMAS["metric_points"], readings).write.parquet(
        f"{tmp_path}/metric_points.parquet"
    )
    monkeypatch.setattr(
        series_windows, "stored_bytes", lambda _: 80 * 2**20, raising=False
    )
    top_points_df = series_windows.top_points(spark, str(tmp_path)).filter(
        "selection = 'top'"
    )
    rows = collect_rows(top_points_df, "place", "ts", spark_partition_id())
    assert len(rows) == 600 and {row[:2] for row in rows} == {
        (1, at(21600)),
        (2, at(46800)),
        (3, at(72000)),
    }
    assert len({partition_id for *_, partition_id in rows}) >= 20
