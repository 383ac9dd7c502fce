"""Daily video popularity computed from a stream of play events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators.recommend.plays import (
    clean_plays,
    count_impressions,
    with_popularity,
)
from tidemill.sources.commits import KeyedTable
from tidemill.storage import materialize
from tidemill.streaming.batches import start_upsert_stream

_KEY_COLUMNS = ["play_day", "videotype", "vid"]


class StreamingPopularity:
    """Running play and impression counts held in Spark's state store. Each micro-batch upserts the changed rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        schema = (
            "play_day date, videotype string, vid string, plays long, impressions long"
        )
        self.counts = KeyedTable(spark, f"{folder}/counts", schema, _KEY_COLUMNS)

    def start(
        self, events: DataFrame, catalog: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start counting play events, using a snapshot of the catalog taken at startup."""
        video_types = materialize(catalog.select("vid", "videotype").distinct())
        return start_upsert_stream(
            self.counts,
            count_impressions(clean_plays(events, video_types), _KEY_COLUMNS),
            self._folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current counts with each video's share of daily impressions for its video type."""
        return with_popularity(self.counts.read(), within=_KEY_COLUMNS[:2]).drop(
            "type_impressions"
        )
