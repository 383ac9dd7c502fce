"""Shared micro-batch helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.times import MILLISECOND
from tidemill.sources.commits import KeyedTable
from tidemill.storage import scratch_scope


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``interval``. If it is None, process available data and stop."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval // MILLISECOND} milliseconds"}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(process_with_cleanup).trigger(**trigger).start()


def start_upsert_stream(
    table: KeyedTable, updates_df: DataFrame, folder: str, interval: timedelta | None
) -> StreamingQuery:
    """Upsert the updated rows from each micro-batch of a stateful stream into ``table`` without reading the table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            # The state store commits only when the batch is consumed, so replayed batches need a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.changes.store(batch_df, batch_id, table.partition_by)

    return start_foreach_batch(updates_df, folder, upsert_batch, interval)


def arrival() -> Column:
    """Return the micro-batch timestamp, which is stable across replays and is stored in state to identify new rows."""
    return current_timestamp()
