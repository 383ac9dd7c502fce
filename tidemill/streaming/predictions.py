"""Prediction logging and outlier detection for a stream of inference requests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, sha2, struct, url_encode, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemill.jobs.inference import score_with_graph
from tidemill.operators.relational import union_all
from tidemill.operators.serving.graph import Unit
from tidemill.operators.serving.outliers import running_outlier_scores
from tidemill.operators.serving.requests import FEATURES, instances, with_request
from tidemill.sources.commits import Commits, KeyedTable
from tidemill.storage import materialize
from tidemill.streaming.batches import arrival, start_upsert_stream, start_foreach_batch

_MAX_FOLDER_NAME_LENGTH = 60


class PredictionLog:
    """Log of requests and inference graph responses, keyed by client and request ID and partitioned by client."""

    _SCHEMA = (
        "client_id string, puid string, log_id long, ts timestamp, request string, response string, "
        "outcome string, problem string, instances int, output array<array<double>>, client string"
    )

    def __init__(self, spark: SparkSession, folder: str, graph: Unit) -> None:
        self._folder, self._graph = folder, graph
        self.entries = KeyedTable(
            spark,
            f"{folder}/entries",
            self._SCHEMA,
            ["client_id", "puid"],
            -col("log_id"),
            partition_by=["client"],
        )

    def start(
        self, requests: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start scoring requests, deduplicating by client and request ID and keeping the lowest ``log_id``."""
        with_arrival = requests.withColumn("arrival", arrival())
        entry = struct("log_id", "ts", "request", "response", "arrival")
        deduplicated = with_arrival.groupBy("client_id", "puid").agg(
            min_by(entry, "log_id").alias("entry")
        )
        new_requests = deduplicated.select("client_id", "puid", "entry.*").where(
            col("arrival") == arrival()
        )
        encoded_id = url_encode("client_id")
        partition = when(
            length(encoded_id) <= _MAX_FOLDER_NAME_LENGTH, encoded_id
        ).otherwise(sha2("client_id", 256))
        scored = (
            score_with_graph(new_requests.drop("arrival"), self._graph)
            .drop("models")
            .withColumn("client", partition)
        )
        return start_upsert_stream(self.entries, scored, self._folder, every)

    def read(self) -> DataFrame:
        """Return the current log entries."""
        return self.entries.read().drop("client")


class StreamingOutlierDetector:
    """Computes outlier scores against each client's earlier requests, keeping their mean and covariance as state.

    Each client's requests must arrive in ``log_id`` order across micro-batches. An out-of-order ID would invalidate
    scores that are already written, so it fails the query. If ``max_history`` is set, the weight of earlier batches is
    capped at that many instances, so the scores adapt to data drift.
    """

    _SUMMARY = "last_id long, count double, mean array<double>, scatter array<double>"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str] = FEATURES,
        max_history: int | None = None,
    ) -> None:
        self._folder = folder
        self._features = list(features)
        self._max_history = max_history
        schema = "log_id long, position int, client_id string, history long, outlier_score double"
        self.scores = Commits(spark, f"{folder}/scores", schema)

    def start(
        self, requests: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the outlier scoring query.

        The stateful operator only receives summary statistics, so a high-volume client can be scored across many tasks.
        """
        parsed = with_request(
            requests.select("log_id", "client_id", "request"), len(self._features)
        )
        instances_df = instances(parsed, ["client_id"], self._features)
        summarize = partial(_summarize_clients, features=self._features)
        summaries = instances_df.mapInPandas(
            summarize, f"client_id string, first_id long, {self._SUMMARY}"
        )
        prior_moments = summaries.groupBy("client_id").applyInPandasWithState(
            partial(_update_client_state, max_history=self._max_history),
            "client_id string, anchor array<double>, sums array<double>",
            self._SUMMARY,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return start_foreach_batch(
            union_all([instances_df, prior_moments]), self._folder, self._score, every
        )

    def read(self) -> DataFrame:
        """Return the outlier scores written so far."""
        return self.scores.read().drop(self.scores.label)

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        instances_df = batch_df.dropna(subset="log_id").drop("anchor", "sums")
        prior_moments = batch_df.dropna(subset="sums").select(
            "client_id", "anchor", "sums"
        )
        self.scores.write(
            running_outlier_scores(instances_df, prior_moments, self._features)[0],
            batch_id,
        )


def _summarize_clients(
    batches: Iterator[pd.DataFrame], features: list[str]
) -> Iterator[pd.DataFrame]:
    """Yield the ``log_id`` range, instance count, mean and scatter matrix per client for each pandas batch."""
    for batch in batches:
        log_ids = batch["log_id"].to_numpy()
        values = batch[features].to_numpy()
        summaries = []
        for client_id, idx in batch.groupby("client_id").indices.items():
            mean = values[idx].mean(axis=0)
            scatter = (values[idx] - mean).T @ (values[idx] - mean)
            summaries.append(
                (
                    client_id,
                    log_ids[idx].min(),
                    log_ids[idx].max(),
                    len(idx),
                    mean,
                    scatter.ravel(),
                )
            )
        yield pd.DataFrame(
            summaries,
            columns=["client_id", "first_id", "last_id", "count", "mean", "scatter"],
        )


def _update_client_state(
    key: tuple[str],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
    max_history: int | None,
) -> Iterator[pd.DataFrame]:
    """Yield a client's prior moments, if any, then merge the micro-batch's summary statistics into its state."""
    summaries = pd.concat(chunks)
    partial_stats = list(
        zip(summaries["count"], summaries["mean"], summaries["scatter"])
    )
    if state.exists:
        last_id, count, mean, scatter = state.get
        if (first_id := summaries["first_id"].min()) <= last_id:
            raise ValueError(
                f"request {first_id} of client {key[0]} is out of order: {last_id} is already scored"
            )
        products = np.reshape(scatter, (len(mean), -1))[np.triu_indices(len(mean))]
        yield pd.DataFrame(
            {
                "client_id": key[0],
                "anchor": [mean],
                "sums": [[count, *[0.0] * len(mean), *products]],
            }
        )
        partial_stats.append((count, mean, scatter))
    counts, means, scatters = map(np.array, zip(*partial_stats))
    mean = counts @ means / counts.sum()
    scatter = (
        scatters.sum(axis=0) + ((means - mean).T * counts @ (means - mean)).ravel()
    )
    weight = min(counts.sum(), max_history or np.inf)
    scatter *= weight / counts.sum()
    state.update(
        (
            int(summaries["last_id"].max()),
            float(weight),
            mean.tolist(),
            scatter.tolist(),
        )
    )
