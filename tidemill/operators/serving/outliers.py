"""Outlier scores: the squared Mahalanobis distance within the leading principal components."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    covar_samp,
    inline,
    least,
    lit,
    min_by,
    rint,
    struct,
    transform,
    when,
)

from tidemill.functions.columns import add_up, alias_columns
from tidemill.operators.ordered import order_groups, running_sum
from tidemill.operators.relational import lookup_join
from tidemill.storage import materialize

# Components with variance at or below this threshold are treated as rounding noise and excluded from the score.
MIN_VARIANCE = 1e-8


def whitening_axes(covariance: np.ndarray, num_components: int) -> np.ndarray:
    """Return the leading eigenvectors as columns, each divided by its standard deviation. Supports batched matrices."""
    variances, axes = np.linalg.eigh(covariance, UPLO="U")
    variances = variances[..., None, -num_components:]
    axes = axes[..., -num_components:]
    return axes / np.sqrt(np.where(variances > MIN_VARIANCE, variances, np.inf))


def outlier_scores(
    instances: DataFrame, features: Sequence[str], num_components: int = 3
) -> DataFrame:
    """Add an ``outlier_score`` to each instance, based on the mean and covariance of all instances."""
    covariances = [
        covar_samp(x, y) for x, y in combinations_with_replacement(features, 2)
    ]
    count, means, upper_entries = instances.agg(
        F.count("*"), array(*map(avg, features)), array(*covariances)
    ).first()
    if count < 2:
        return instances.withColumn("outlier_score", lit(0.0))
    axes = whitening_axes(
        _upper_triangle(np.array(upper_entries), len(features)), num_components
    )
    centred = [col(name) - mean for name, mean in zip(features, means)]
    projections = [
        add_up(value * weight for value, weight in zip(centred, axis))
        for axis in axes.T.tolist()
    ]
    return instances.withColumn(
        "outlier_score", add_up(projection**2 for projection in projections)
    )


def running_outlier_scores(
    instances: DataFrame,
    moments: DataFrame | None,
    features: Sequence[str],
    num_components: int = 3,
    min_history: int = 30,
) -> tuple[DataFrame, DataFrame]:
    """Score each instance against its client's instances with a lower ``log_id``.

    ``moments`` holds each client's accumulated sums from previous calls. Returns the scores (null with fewer than
    ``min_history`` prior instances) and the updated moments of the clients in ``instances``. Running sums are computed
    over partitions of a client's requests, which spreads a skewed client across tasks. Features are shifted by the
    client's first instance, the ``anchor``, to avoid catastrophic cancellation when they are large with low variance.
    """
    anchors = instances.groupBy("client_id").agg(
        min_by(array(*features), struct("log_id", "position")).alias("anchor")
    )
    if moments is not None:
        moments = moments.join(anchors, "client_id", "left_semi")
        anchors = anchors.join(moments, "client_id", "left_anti").unionByName(
            moments.select("client_id", "anchor")
        )
    anchors = materialize(anchors)

    offsets = [col(name) - col("anchor")[index] for index, name in enumerate(features)]
    terms = [
        lit(1.0),
        *offsets,
        *[x * y for x, y in combinations_with_replacement(offsets, 2)],
    ]
    sum_columns = [f"sum_{index}" for index in range(len(terms))]
    # One row per request, so the collected list is bounded by the size of the logged message.
    requests = (
        lookup_join(instances, anchors, ["client_id"])
        .groupBy("client_id", "log_id")
        .agg(
            collect_list(struct("position", array(*offsets).alias("offset"))).alias(
                "rows"
            ),
            *alias_columns(
                {name: F.sum(term) for name, term in zip(sum_columns, terms)}
            ),
        )
    )
    if moments is not None:
        # The previous sums have a null log_id, so they sort first.
        previous_sums = moments.select(
            "client_id",
            *alias_columns(
                {name: col("sums")[index] for index, name in enumerate(sum_columns)}
            ),
        )
        requests = requests.unionByName(previous_sums, allowMissingColumns=True)

    ordered = order_groups(requests, ["client_id"], ["log_id"])
    prefix_sums = ordered.scan(
        **{f"{name}_before": running_sum(name, inclusive=False) for name in sum_columns}
    ).rows
    sums = array(*[coalesce(f"{name}_before", lit(0.0)) for name in sum_columns])
    exploded = prefix_sums.select(
        "log_id", "client_id", sums.alias("sums"), inline("rows")
    )
    history_count = rint(col("sums")[0]).cast("long")
    score = when(
        history_count >= min_history,
        _mahalanobis_distance(
            col("offset"), col("sums"), len(features), num_components
        ),
    )
    totals = ordered.rows.groupBy("client_id").agg(
        array(*map(F.sum, sum_columns)).alias("sums")
    )
    return (
        exploded.select(
            "log_id",
            "position",
            "client_id",
            history_count.alias("history"),
            score.alias("outlier_score"),
        ),
        totals.join(anchors, "client_id"),
    )


def cap_moment_weights(moments: DataFrame, max_instances: int) -> DataFrame:
    """Cap the effective sample size at ``max_instances`` so that old data decays, preserving mean and covariance."""
    scale = least(max_instances / col("sums")[0], lit(1.0))
    return moments.withColumn("sums", transform("sums", lambda total: total * scale))


def _mahalanobis_distance(
    offset: Column, sums: Column, num_features: int, num_components: int
) -> Column:
    @arrow_udf("double")
    def compute_distances(offsets: pa.Array, moments: pa.Array) -> pa.Array:
        points = offsets.flatten().to_numpy().reshape(-1, num_features)
        count, offset_sums, product_sums = np.split(
            moments.flatten().to_numpy().reshape(len(points), -1),
            [1, 1 + num_features],
            axis=1,
        )
        mean = offset_sums / np.maximum(count, 1)
        scatter = (
            _upper_triangle(product_sums, num_features)
            - offset_sums[:, :, None] * mean[:, None, :]
        )
        axes = whitening_axes(
            scatter / np.maximum(count - 1, 1)[:, :, None], num_components
        )
        return pa.array(
            np.square(np.einsum("nf,nfc->nc", points - mean, axes)).sum(axis=1)
        )

    return compute_distances(offset, sums)


def _upper_triangle(entries: np.ndarray, size: int) -> np.ndarray:
    matrix = np.zeros((*entries.shape[:-1], size, size))
    rows, columns = np.triu_indices(size)
    matrix[..., rows, columns] = entries
    return matrix
