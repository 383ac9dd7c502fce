"""Brute-force reference metrics for validating trained models and approximate results."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import run_sql
from tidemill.plans import learning_sql, recommend_sql, serving_sql


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counted as half."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def baseline_auc(train_df: pd.DataFrame, test_df: pd.DataFrame, key: str) -> float:
    """Return the test AUC of a baseline that predicts the mean training label for each key."""
    label_means = train_df.groupby(key)["label"].mean()
    return auc(
        test_df["label"], test_df[key].map(label_means).fillna(train_df["label"].mean())
    )


def mahalanobis(
    history: np.ndarray, points: np.ndarray, num_components: int = 3
) -> np.ndarray:
    """Return the squared Mahalanobis distances of ``points`` in the top principal components of ``history``."""
    _, singular_values, axes = np.linalg.svd(
        history - history.mean(axis=0), full_matrices=False
    )
    variances = singular_values[:num_components] ** 2 / (len(history) - 1)
    projected = (points - history.mean(axis=0)) @ axes[:num_components].T
    return (projected[:, variances > 1e-8] ** 2 / variances[variances > 1e-8]).sum(
        axis=1
    )


def similarity_recall(actual_df: pd.DataFrame, data_dir: str, n: int = 20) -> float:
    """Return the fraction of retrieved neighbours at least as similar as the exact ``n``-th nearest neighbour.

    Also assert that neighbour counts and cosine similarities match the exact results.
    """
    exact_df = run_sql(recommend_sql.ALL_SIMILARITIES, data_dir).to_pandas()
    top_cosines = (
        exact_df.sort_values("cosine", ascending=False)
        .groupby("vid")
        .head(n)
        .groupby("vid")["cosine"]
    )
    assert (
        actual_df.groupby("vid")["neighbor"].nunique().to_dict()
        == top_cosines.size().to_dict()
    )
    joined_df = actual_df.merge(
        exact_df, on=["vid", "neighbor"], how="left", suffixes=("", "_true")
    )
    np.testing.assert_allclose(joined_df["cosine"], joined_df["cosine_true"])
    return (
        actual_df["cosine"] >= actual_df["vid"].map(top_cosines.min()) - 1e-9
    ).mean()


def linear_optimality_gap(
    weights_df: pd.DataFrame, data_dir: str, l2: float = 0.0001
) -> float:
    """Return a gradient-based upper bound on the linear model's optimality gap, relative to its objective value."""
    train_df = (
        run_sql(learning_sql.SPARSE_SAMPLE_FEATURES, data_dir)
        .to_pandas()
        .query("dataset == 'train'")
    )
    train_df = pd.concat(
        [train_df, train_df.drop_duplicates("line_id").assign(feature=-1, value=1.0)],
        ignore_index=True,
    )
    weights = weights_df.set_index("feature")["weight"]
    assert (
        weights_df.set_index("feature")["line_count"].to_dict()
        == train_df.groupby("feature")["line_id"].nunique().to_dict()
    )
    logits = (
        (train_df["value"] * train_df["feature"].map(weights))
        .groupby(train_df["line_id"])
        .sum()
    )
    labels = train_df.groupby("line_id")["label"].first()
    objective = (np.logaddexp(0, logits) - labels * logits).mean() + l2 / 2 * (
        weights**2
    ).sum()
    errors = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
    gradient = (train_df["value"] * train_df["line_id"].map(errors)).groupby(
        train_df["feature"]
    ).sum() + l2 * weights
    return (gradient**2).sum() / (2 * l2) / objective


def nearest_centroid_accuracy(data_dir: str) -> float:
    """Return the accuracy of a nearest-centroid classifier on the held-out last day."""
    df = run_sql(serving_sql.LABELLED_INSTANCES, data_dir).to_pandas()
    features = np.stack(df["x"])
    labels = df["label"].to_numpy()
    is_training = df["is_training"].to_numpy()
    centroids = np.stack(
        [features[is_training & (labels == label)].mean(axis=0) for label in range(3)]
    )
    predictions = np.linalg.norm(
        features[~is_training, None] - centroids, axis=2
    ).argmin(axis=1)
    return (predictions == labels[~is_training]).mean()
