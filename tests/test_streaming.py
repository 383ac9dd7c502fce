"""Streaming results must match batch results regardless of input splits, restarts and replayed micro-batches."""

import json
import time
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten

from tests.measures import mahalanobis
from tests.support import (
    assert_same_table,
    at,
    collect_column,
    get_data_dir,
    make_df,
    collect_rows,
    run_sql,
)
from tests.test_alerts import make_alert_rules, make_series_and_readings, through
from tidemill.functions.numbers import array_mean
from tidemill.functions.times import SECOND
from tidemill.operators.serving.graph import build_graph
from tidemill.operators.serving.requests import FEATURES
from tidemill.operators.serving.routing import Bandit
from tidemill.plans import serving_sql, streams_sql
from tidemill.plans.inputs import ALERT_PERIOD, SERVED_GRAPH
from tidemill.sources.tables import SCHEMAS, read_table, stream_table
from tidemill.streaming.bandit import StreamingBandit
from tidemill.streaming.metrics import StreamingAlertEvaluator, StreamingTimeBuckets
from tidemill.streaming.popularity import StreamingPopularity
from tidemill.streaming.predictions import StreamingOutlierDetector, PredictionLog


class StreamingHarness:
    """Manages a file source that receives tables in chunks and the working directory of the job under test."""

    def __init__(self, spark, root: Path) -> None:
        self.spark = spark
        self.inbox = root / "inbox"
        self.folder = str(root / "job")
        self.tables = get_data_dir("sf0.001")

    def parts(self, table_name: str, shuffled: bool) -> list:
        table = pq.read_table(f"{self.tables}/{table_name}.parquet")
        order = (
            np.random.default_rng(1).permutation(len(table))
            if shuffled
            else np.argsort(table[0].to_numpy())
        )
        return [table.take(indices) for indices in np.array_split(order, 3)]

    def deliver(self, table_name: str, chunk) -> None:
        table_dir = self.inbox / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            chunk, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )

    def stream(self, table_name: str):
        return stream_table(self.spark, str(self.inbox), table_name)

    def finish_uncommitted(self, query) -> None:
        """Await termination, then delete the last commit log entry to simulate a crash just before the commit."""
        query.awaitTermination()
        for commit_file in Path(self.folder, "checkpoint", "commits").iterdir():
            if commit_file.name in (
                f"{query.lastProgress.batchId}",
                f".{query.lastProgress.batchId}.crc",
            ):
                commit_file.unlink()

    def follow(self, make_job, chunks_by_table: dict[str, list], *static_dfs):
        """Restart the job after writing each input chunk. Every micro-batch is processed twice."""
        for chunks in zip(*chunks_by_table.values()):
            for table_name, chunk in zip(chunks_by_table, chunks):
                self.deliver(table_name, chunk)
            self.finish_uncommitted(
                make_job().start(*map(self.stream, chunks_by_table), *static_dfs)
            )
        job = make_job()
        job.start(*map(self.stream, chunks_by_table), *static_dfs).awaitTermination()
        return job

    def assert_equals_sql(self, result_df, sql: str) -> None:
        assert_same_table(result_df.toArrow(), run_sql(sql, self.tables))


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_popularity_matches_batch_result(spark, rig):
    chunks_by_table = {"play_events": rig.parts("play_events", shuffled=True)}
    job = rig.follow(
        lambda: StreamingPopularity(spark, rig.folder),
        chunks_by_table,
        read_table(spark, rig.tables, "video_catalog"),
    )
    assert job.counts.changes.numbers() == [0, 1, 2]
    rig.assert_equals_sql(job.read(), streams_sql.STREAM_VIDEO_POPULARITY)


def test_time_buckets_handle_out_of_order_corrections(spark, rig):
    job = rig.follow(
        lambda: StreamingTimeBuckets(spark, rig.folder),
        {"metric_points": rig.parts("metric_points", shuffled=True)},
    )
    rig.assert_equals_sql(job.read(), streams_sql.STREAM_TIME_BUCKETS)


def test_alerts_read_only_affected_hour_for_late_data(rig):
    series, readings = make_series_and_readings(load=[1, 1, 1])
    job = StreamingAlertEvaluator(
        rig.folder, make_alert_rules({}), series, through(20_000)
    )
    rig.deliver(
        "metric_points",
        readings.union(
            make_df(SCHEMAS["metric_points"], [(50, 0, at(15_000), 9.0)])
        ).toArrow(),
    )
    job.start(rig.stream("metric_points")).awaitTermination()
    rig.deliver(
        "metric_points",
        make_df(SCHEMAS["metric_points"], [(99, 0, at(20), 9.0)]).toArrow(),
    )
    with mock.patch.object(job.readings, "read", wraps=job.readings.read) as read_spy:
        job.start(rig.stream("metric_points")).awaitTermination()

    assert [
        job.readings.read(*call.args).count() for call in read_spy.call_args_list
    ] == [4]
    expected = [
        (10, "ok"),
        (20, "alerting"),
        (30, "ok"),
        (40, "no_data"),
        (15_000, "alerting"),
        (15_010, "no_data"),
    ]
    assert sorted(collect_rows(job.read(), "tick", "new_state")) == [
        (at(second), state) for second, state in expected
    ]


def test_alerts_with_event_time_clock_match_batch_result(spark, rig):
    def get_max_event_time():
        return collect_rows(
            read_table(spark, str(rig.inbox), "metric_points"), F.max("ts")
        )[0][0]

    static_dfs = [
        read_table(spark, rig.tables, name) for name in ("alert_rules", "metric_series")
    ]
    chunks_by_table = {"metric_points": rig.parts("metric_points", shuffled=False)}
    rig.follow(
        lambda: StreamingAlertEvaluator(
            rig.folder, *static_dfs, ALERT_PERIOD, get_max_event_time
        ),
        chunks_by_table,
    )
    job = StreamingAlertEvaluator(rig.folder, *static_dfs, ALERT_PERIOD)
    job.catch_up()
    rig.assert_equals_sql(job.read(), streams_sql.STREAM_ALERT_TRANSITIONS)


def test_alert_transitions_to_no_data_on_idle_stream(rig):
    series, readings = make_series_and_readings(load=[9])
    rig.deliver("metric_points", readings.toArrow())
    now = [at(10)]
    job = StreamingAlertEvaluator(
        rig.folder, make_alert_rules({}), series, through(100), clock=lambda: now[0]
    )
    query = job.start(rig.stream("metric_points"), every=SECOND)

    def wait_for_states(expected_states):
        deadline = time.monotonic() + 180
        while collect_column(job.history.states(), "state") != expected_states:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.5)

    try:
        wait_for_states(["alerting"])
        now[0] = at(20)
        wait_for_states(["no_data"])
    finally:
        query.stop()
    assert collect_rows(job.read().orderBy("tick"), "tick", "new_state") == [
        (at(10), "alerting"),
        (at(20), "no_data"),
    ]


def test_prediction_log_matches_batch_result_and_is_partitioned_by_client(spark, rig):
    chunks_by_table = {"prediction_log": rig.parts("prediction_log", shuffled=True)}
    log_df = rig.follow(
        lambda: PredictionLog(spark, rig.folder, build_graph(SERVED_GRAPH)),
        chunks_by_table,
    ).read()
    output_cols = [
        "client_id",
        "puid",
        "log_id",
        "ts",
        "outcome",
        "instances",
        array_mean(flatten("output")).alias("mean_score"),
    ]
    rig.assert_equals_sql(
        log_df.select(*output_cols), streams_sql.STREAM_PREDICTION_LOG
    )
    partition_dirs = {
        path.name for path in Path(rig.folder).glob("entries/changes/*/client=*")
    }
    assert partition_dirs == {
        f"client={client}" for client in collect_column(log_df, "client_id")
    }


def test_outlier_scores_match_sequential_computation(spark, rig):
    job = rig.follow(
        lambda: StreamingOutlierDetector(spark, rig.folder),
        {"prediction_log": rig.parts("prediction_log", shuffled=False)},
    )
    instances = (
        run_sql(serving_sql.PREDICTION_INSTANCES, rig.tables)
        .to_pandas()
        .sort_values(["log_id", "position"])
    )
    features = instances[list(FEATURES)].to_numpy()
    expected = []
    for point, client, log_id in zip(
        features, instances["client_id"], instances["log_id"]
    ):
        history = features[
            (instances["client_id"] == client) & (instances["log_id"] < log_id)
        ]
        score = mahalanobis(history, point[None])[0] if len(history) >= 30 else None
        expected.append(pytest.approx((len(history), score)))
    assert (
        collect_rows(
            job.read().orderBy("log_id", "position"), "history", "outlier_score"
        )
        == expected
    )


def test_outlier_detector_rejects_out_of_order_requests(spark, rig):
    earlier_chunk, later_chunk, _ = rig.parts("prediction_log", shuffled=False)
    job = StreamingOutlierDetector(spark, rig.folder)
    rig.deliver("prediction_log", later_chunk)
    job.start(rig.stream("prediction_log")).awaitTermination()
    rig.deliver("prediction_log", earlier_chunk)
    with pytest.raises(StreamingQueryException, match="out of order"):
        job.start(rig.stream("prediction_log")).awaitTermination()
    assert job.scores.numbers() == [0]


def test_bandit_statistics_handle_feedback_arriving_before_request(spark, rig):
    chunks_by_table = {
        name: rig.parts(name, shuffled=True)
        for name in ("prediction_log", "prediction_feedback")
    }
    job = rig.follow(lambda: StreamingBandit(spark, rig.folder), chunks_by_table)
    rig.assert_equals_sql(job.read(), streams_sql.STREAM_BANDIT_STATE)


def test_bandit_routes_on_feedback_and_reattributes_reward_to_late_request(spark, rig):
    def make_request(log_id, puid, second, branch):
        # Synthetic request and response payloads.
        messages = {
            "request": {"data": {"ndarray": [[0] * 6]}},
            "response": {"meta": {"routing": {"bandit": branch}}},
        }
        payloads = {name: json.dumps(message) for name, message in messages.items()}
        return {
            "log_id": log_id,
            "client_id": "c",
            "puid": puid,
            "ts": at(second),
            **payloads,
        }

    batches = [
        (
            [make_request(5, "a", 10, branch=0)],
            [(1, "a", at(3600), 0.0, None), (2, "a", at(3611), 1.0, None)],
        ),
        ([make_request(1, "a", 0, branch=2)], []),
        ([make_request(9, "b", 20, branch=0)], []),
    ]
    job = StreamingBandit(spark, rig.folder, Bandit(epsilon=0))
    for batch in batches:
        for table_name, rows in zip(("prediction_log", "prediction_feedback"), batch):
            rig.deliver(table_name, make_df(SCHEMAS[table_name], rows).toArrow())
        job.start(
            rig.stream("prediction_log"), rig.stream("prediction_feedback"), route=True
        ).awaitTermination()
    assert collect_column(job.routes.read(), "branch", "batch") == [0, 1, 0]
    assert collect_rows(job.read()) == [("c", 2, 1, 0, 0.5)]
