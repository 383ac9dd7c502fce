"""Batch inference over logged requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidemill.functions.messages import format_message
from tidemill.operators.serving.graph import Unit, score_graph
from tidemill.operators.serving.requests import FEATURES, with_request, with_response
from tidemill.operators.serving.units import Model, apply_model
from tidemill.sources.warehouse import Table


def score_with_graph(request_log: DataFrame, graph: Unit) -> DataFrame:
    """Score requests with ``graph``, overwriting ``response`` and adding ``outcome`` (scored, failed or unusable)."""
    scored = score_graph(with_response(with_request(request_log)), graph)
    meta = {"puid": "puid", "tags": "tags", "routing": "route"}
    return _with_outcome(
        scored, format_message(col("output"), col("form"), col("names"), **meta)
    )


def score_with_model(
    request_log: DataFrame, model: Model, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Score like ``score_with_graph``, but with one user-supplied model. Each response uses its request's format."""
    scored = apply_model(
        with_request(request_log, len(feature_names)), model, feature_names
    )
    class_names = getattr(model, "class_names", None)
    return _with_outcome(
        scored, format_message(col("output"), col("form"), class_names, puid="puid")
    )


def _with_outcome(scored: DataFrame, response) -> DataFrame:
    succeeded = col("problem").isNull()
    outcome = (
        when(succeeded, "scored")
        .when(col("instances") > 0, "failed")
        .otherwise("unusable")
    )
    predictions = scored.withColumns(
        {"response": when(succeeded, response), "outcome": outcome}
    )
    return predictions.drop("matrix", "form", "names", "tags", "routing", "route")


def write_predictions(
    predictions: DataFrame, path: str, write_mode: str = "only_if_empty"
) -> DataFrame:
    """Write one row per request and return the stored table.

    The table is partitioned by ``outcome`` to quarantine unusable and failed requests, with the error in ``problem``.
    """
    table = Table(predictions.sparkSession, path, ["outcome"], rebalance=False)
    table.save(predictions.drop("request"), write_mode)
    return table.read()
