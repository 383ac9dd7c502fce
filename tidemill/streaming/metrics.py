"""Streaming aggregations and alert evaluation for metric readings.

A correction can replace a reading of any age, and aggregates such as minimum and median cannot be updated by
subtraction. Raw readings are therefore retained, and each micro-batch recomputes only the results it can affect.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_add,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.columns import optimization_barrier, alias_columns
from tidemill.functions.numbers import array_sum, finite_or_null, floor_divide
from tidemill.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    MINUTE,
    TimeRange,
    floor_time,
    micros,
)
from tidemill.jobs.alerting import AlertHistory
from tidemill.operators import alerts
from tidemill.operators.series.points import SERIES, filter_by_series
from tidemill.session import with_setting
from tidemill.sources.commits import KeyedTable
from tidemill.sources.tables import SCHEMAS
from tidemill.storage import glob_paths
from tidemill.streaming.batches import start_upsert_stream, start_foreach_batch

_OPEN_FILES, _ROWS_PER_FILE = 64, 2**13
# Each open file buffers a row group, plus a page and a dictionary per column, so these options limit task memory.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 2**19,
    "parquet.page.size": 2**16,
    "parquet.dictionary.page.size": 2**16,
}


class StreamingTimeBuckets:
    """Streaming aggregates per series and time bucket. The state store holds the raw readings for each group."""

    _SCHEMA = (
        "series_id long, bucket timestamp, readings long, valid long, "
        "total double, mean double, minimum double, maximum double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, step: timedelta = 5 * MINUTE
    ) -> None:
        self._folder, self._step = folder, step
        self.buckets = KeyedTable(
            spark, f"{folder}/buckets", self._SCHEMA, [SERIES, "bucket"]
        )

    def start(
        self, readings: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that deduplicates readings and upserts the aggregates for each bucket."""
        received = col("received")
        values = col("values")

        def is_latest_version(reading: Column, index: Column) -> Column:
            return ~reading["ts"].eqNullSafe(get(received, index + 1)["ts"])

        reading = struct("ts", "point_id", finite_or_null("value").alias("value"))
        buckets = readings.groupBy(SERIES, floor_time("ts", self._step).alias("bucket"))
        buckets = buckets.agg(sort_array(collect_list(reading)).alias("received"))
        buckets = buckets.withColumn(
            "values",
            optimization_barrier(F.filter(received, is_latest_version)["value"]),
        )
        valid_count = size(array_compact(values)).cast("long")
        total = when(valid_count > 0, array_sum(array_compact(values)))
        stats = {
            "readings": size(values).cast("long"),
            "valid": valid_count,
            "total": total,
            "mean": try_divide(total, valid_count),
            "minimum": array_min(values),
            "maximum": array_max(values),
        }
        return start_upsert_stream(
            self.buckets,
            buckets.select(SERIES, "bucket", *alias_columns(stats)),
            self._folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current bucket aggregates."""
        return self.buckets.read()


class HourlyReadingsTable:
    """Parquet table of raw readings, partitioned by hour for partition pruning."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def append(self, readings: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. Replaying a batch overwrites its own files.

        Readings mostly arrive in time order, so each task spans few hours and can use concurrent writers without a
        shuffle or sort. A batch that would produce many small files this way is first rebalanced by hour.
        """
        df = readings.withColumns(
            {
                "hour": floor_divide(unix_micros("ts"), micros(HOUR)),
                "batch": lit(batch_id),
            }
        )
        if self._lies_by_hour(df):
            with with_setting(
                df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
            ):
                self._write(df.write.options(**_SMALL_BUFFER_OPTIONS))
        else:
            self._write(df.hint("rebalance", "hour").write)

    def read(self, period: TimeRange) -> DataFrame:
        """Read the hourly partitions that overlap ``period``."""
        hours = range(
            micros(period.first) // micros(HOUR),
            micros(period.last) // micros(HOUR) + 1,
        )
        partition_paths = glob_paths(self._spark, f"{self._folder}/hour=*")
        return self._read(
            [path for path in partition_paths if int(path.rpartition("=")[2]) in hours]
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the readings written by the given micro-batch."""
        return self._read(
            glob_paths(self._spark, f"{self._folder}/hour=*/batch={batch_id}")
        )

    @staticmethod
    def _lies_by_hour(df: DataFrame) -> bool:
        """Check that one file per task and hour meets the open file limit and the minimum average rows per file."""
        file_stats = df.groupBy(spark_partition_id().alias("task"), "hour").count()
        task_stats = file_stats.groupBy("task").agg(
            count("*").alias("files"), F.sum("count").alias("rows")
        )
        within_limits = (F.max("files") <= _OPEN_FILES) & (
            F.sum("rows") >= _ROWS_PER_FILE * F.sum("files")
        )
        return bool(task_stats.agg(within_limits).first()[0])

    def _write(self, writer: DataFrameWriter) -> None:
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder, "overwrite", ["hour", "batch"]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(SCHEMAS["metric_points"])
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class StreamingAlertEvaluator:
    """Evaluates alert rules at each scheduled tick in ``period``, up to the current ``clock`` time.

    Evaluations are clock-driven and span many series, so they query a readings table instead of keyed state.
    """

    def __init__(
        self,
        folder: str,
        rules: DataFrame,
        series: DataFrame,
        period: TimeRange,
        clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
    ) -> None:
        self._spark = rules.sparkSession
        self._folder = folder
        self._rules = rules
        self._series = series
        self._period = period
        self._clock = clock
        self.readings = HourlyReadingsTable(self._spark, f"{folder}/readings")
        self.history = AlertHistory(self._spark, folder)

    def start(
        self, readings: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the alerting query. If ``every`` is set, a heartbeat triggers batches even when no readings arrive."""
        if every is not None:
            heartbeat = (
                self._spark.readStream.format("rate")
                .load()
                .select(col("timestamp").alias("ts"))
            )
            readings = readings.unionByName(heartbeat, allowMissingColumns=True)
        return start_foreach_batch(readings, self._folder, self._update, every)

    def catch_up(self) -> None:
        """Evaluate all pending ticks up to the current time.

        This runs in every micro-batch. Call it explicitly after a run without a trigger interval, since such a run
        executes no batch if there is no new data.
        """
        pending_range = TimeRange(
            self._evaluated_through(), min(self._clock(), self._period.last), "right"
        )
        if pending_range.start < pending_range.end:
            self._evaluate(pending_range)

    def read(self) -> DataFrame:
        """Return the alert state transitions based on the data received so far."""
        return self.history.transitions()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.append(batch_df.dropna(subset="point_id"), batch_id)
        if (cutoff := self._evaluated_through()) >= self._period.first:
            self._correct(
                self.readings.read_batch(batch_id).filter(col("ts") <= cutoff), cutoff
            )
        self.catch_up()

    def _correct(self, late_readings: DataFrame, cutoff: datetime) -> None:
        """Re-evaluate the ticks affected by late readings, plus the next tick, for rules that match their series.

        Later ticks can only change for rules that keep their state when data is missing.
        """
        affected_series = filter_by_series(
            self._series, late_readings.select(SERIES).distinct()
        )
        start, end = late_readings.agg(
            F.min(unix_micros("ts")), F.max(unix_micros("ts"))
        ).first()
        if start is None:
            return
        conditions = alerts.get_active_conditions(
            alerts.find_rules_for_series(self._rules, affected_series)
        )
        affected_until = try_add(end + col("span"), "every")
        replay_end = least(
            when(~col("no_data_state").eqNullSafe(alerts.KEEP_STATE), affected_until),
            lit(micros(cutoff)),
        )
        start = max(start, micros(self._period.first))
        end = conditions.agg(F.max(replay_end)).first()[0]
        if end is not None and start <= end:
            self._evaluate(
                TimeRange(
                    EPOCH + start * MICROSECOND, EPOCH + end * MICROSECOND, "both"
                ),
                affected_series,
            )

    def _evaluate(
        self, tick_range: TimeRange, affected_series: DataFrame | None = None
    ) -> None:
        max_lookback = (
            alerts.get_active_conditions(self._rules).agg(F.max("span")).first()[0] or 0
        )
        readings = self.readings.read(
            TimeRange(
                tick_range.first - max_lookback * MICROSECOND, tick_range.last, "both"
            )
        )
        self.history.evaluate(
            self._rules, self._series, readings, tick_range, affected_series
        )

    def _evaluated_through(self) -> datetime:
        return self.history.evaluated_through() or self._period.first - MICROSECOND
