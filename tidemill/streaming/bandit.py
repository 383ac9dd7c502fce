"""A multi-armed bandit that learns from request and feedback streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.times import HOUR, MICROSECOND, add_time, floor_time
from tidemill.operators.relational import union_all
from tidemill.operators.series.moving import with_trailing_statistics
from tidemill.operators.serving.routing import Bandit
from tidemill.sources.commits import Commits
from tidemill.storage import materialize
from tidemill.streaming.batches import arrival, start_foreach_batch

_STATISTICS_SCHEMA = (
    "client_id string, branch int, tries long, successes long, estimate double"
)
_ROUTES_SCHEMA = (
    "log_id long, client_id string, puid string, best_branch int, branch int"
)
_EVENT_COLUMNS = (
    "ts",
    "log_id",
    "client_id",
    "instances",
    "branch",
    "feedback_id",
    "reward",
    "arrival",
)


class StreamingBandit:
    """Maintain per-client branch statistics and use them to route new requests.

    Feedback is attributed to the first logged request with the same ``puid`` in the preceding ``within`` interval.
    Either side can arrive first and be arbitrarily late, which a watermarked stream-stream join cannot support, so
    both are kept in state, keyed by ``puid`` and time bucket. Each micro-batch matches the affected buckets with and
    without its new rows and applies the delta to the statistics. The statistics have one row per client and branch
    and are written as a full snapshot after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bandit: Bandit = Bandit(),
        within: timedelta = HOUR,
    ) -> None:
        self._folder = folder
        self._bandit = bandit
        self._within = within
        self.statistics = Commits(spark, f"{folder}/statistics", _STATISTICS_SCHEMA)
        self.routes = Commits(spark, f"{folder}/routes", _ROUTES_SCHEMA, label="batch")

    def start(
        self,
        requests_df: DataFrame,
        feedback_df: DataFrame,
        every: timedelta | None = None,
        route: bool = False,
    ) -> StreamingQuery:
        """Start consuming both streams. If ``route`` is set, route requests using statistics from earlier batches."""
        time_bucket = floor_time("ts", self._within)
        is_request = col("log_id").isNotNull()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_events_df = materialize(batch_df)
            previous_stats_df = self.statistics.read_latest(before=batch_id)
            if route:
                new_requests_df = batch_events_df.filter(
                    col("is_new") & is_request & (col("stretch") == time_bucket)
                )
                new_requests_df = new_requests_df.select("log_id", "client_id", "puid")
                self.routes.write(
                    self._bandit.route(
                        new_requests_df,
                        self._bandit.state(previous_stats_df, new_requests_df),
                    ),
                    batch_id,
                )
            self.statistics.write(
                self._bandit.tally(
                    union_all([previous_stats_df, self._changes(batch_events_df)])
                ),
                batch_id,
            )

        events_df = union_all(
            [self._bandit.decisions(requests_df), feedback_df.dropna(subset="puid")]
        )
        # Also assign each request to the next time bucket, since its feedback may fall there.
        buckets = array_compact(
            array(time_bucket, when(is_request, add_time(time_bucket, self._within)))
        )
        bucketed_df = events_df.withColumn("arrival", arrival()).withColumn(
            "stretch", explode(buckets)
        )
        updates_df = bucketed_df.groupBy("puid", "stretch").agg(
            collect_list(struct(*_EVENT_COLUMNS)).alias("events")
        )
        updates_df = updates_df.select("puid", "stretch", inline("events"))
        updates_df = updates_df.withColumn("is_new", col("arrival") == arrival())
        return start_foreach_batch(updates_df, self._folder, process_batch, every)

    def read(self) -> DataFrame:
        """Return the latest statistics for branches with at least one trial."""
        return self.statistics.read_latest().filter(col("tries") > 0)

    def _changes(self, events_df: DataFrame) -> DataFrame:
        """Return signed trial and success counts: positive for all events, negative to retract earlier counts."""
        sign = col("sign")
        signed_df = events_df.withColumn("sign", explode(lit([1, -1]))).filter(
            (sign == 1) | ~col("is_new")
        )
        credits_df = self._bandit.credits(
            self._match(signed_df, ["puid", "stretch", "sign"])
        )
        signed_counts = [
            (sign * col(name)).alias(name) for name in ("tries", "successes")
        ]
        return credits_df.select("client_id", "branch", *signed_counts)

    def _match(self, events_df: DataFrame, group_cols: list[str]) -> DataFrame:
        """Match feedback to its request using a rolling minimum, avoiding a many-to-many join on hot keys."""
        request = when(
            col("log_id").isNotNull(),
            struct("log_id", "client_id", "instances", "branch"),
        )
        timeline_df = events_df.select(
            *group_cols, "ts", "feedback_id", "reward", request.alias("value")
        )
        tiebreakers = ["value.log_id", "feedback_id"]
        matched = with_trailing_statistics(
            timeline_df,
            self._within + MICROSECOND,
            {"request": "min"},
            by=group_cols,
            ties=tiebreakers,
        )
        return matched.rows.dropna(subset="feedback_id").select(
            *group_cols, "reward", "request.*"
        )
