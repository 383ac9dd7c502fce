"""Classifiers over a few numeric features, as Spark ML pipelines that can be saved and loaded."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    try_divide,
)

from tidemill.functions.columns import add_up, resolve_option
from tidemill.models.training import Shards

CLASSIFIER_KINDS = ("logistic", "softmax", "tree", "mlp")
_SEED = 1
_TOLERANCE = 1e-4
MAX_ITERATIONS = 1000


def _build_estimators(
    kind: str, num_features: int, num_classes: int, max_iterations: int
) -> list[Estimator]:
    solver_params = {"maxIter": max_iterations, "tol": _TOLERANCE}

    def build_one_vs_rest(label: int) -> Estimator:
        output_cols = {
            "probabilityCol": f"probability_{label}",
            "rawPredictionCol": f"raw_{label}",
            "predictionCol": f"is_{label}",
        }
        return LogisticRegression(
            family="binomial",
            labelCol=f"label_{label}",
            **output_cols,
            regParam=0.001,
            **solver_params,
        )

    builders = {
        "logistic": lambda: [build_one_vs_rest(label) for label in range(num_classes)],
        "softmax": lambda: [
            LogisticRegression(family="multinomial", regParam=0.001, **solver_params)
        ],
        "tree": lambda: [
            DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=10, seed=_SEED)
        ],
        "mlp": lambda: [
            MultilayerPerceptronClassifier(
                layers=[num_features, 8, num_classes], seed=_SEED, **solver_params
            )
        ],
    }
    return resolve_option(builders, kind, "kind of classifier")()


def fit_classifier(
    train_df: DataFrame,
    kind: str,
    features: Sequence[str],
    num_classes: int,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit one of ``CLASSIFIER_KINDS`` to predict ``label``, a zero-based class index.

    ``logistic`` fits a one-vs-rest binomial model per class. Warns if the fit reaches ``max_iterations`` before
    converging.
    """
    binary_labels = {
        f"label_{label}": (col("label") == label).cast("double")
        for label in range(num_classes)
    }
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        *_build_estimators(kind, len(features), num_classes, max_iterations),
    ]
    # Set the class count in the label metadata so the model keeps its shape when the training data lacks a class.
    annotated_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    model = Pipeline(stages=stages).fit(annotated_df.withColumns(binary_labels))
    summaries = [
        stage.summary for stage in model.stages if getattr(stage, "hasSummary", False)
    ]
    # ``summary`` is a method on the MLP model but a property on the logistic regression models.
    if any(
        (summary() if callable(summary) else summary).totalIterations >= max_iterations
        for summary in summaries
    ):
        warnings.warn(
            f"the {kind} fit did not converge in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    return model


def save_classifiers(
    train_df: DataFrame,
    features: Sequence[str],
    num_classes: int,
    output_dir: str,
    kinds: Sequence[str] = CLASSIFIER_KINDS,
    rows_per_shard: int = 100_000,
) -> dict[str, PipelineModel]:
    """Fit the classifier ``kinds`` concurrently and save each to ``{output_dir}/{kind}`` for ``PipelineModel.load``."""
    # Spark ML samples and sums per partition. Sharding makes the models independent of the input partitioning.
    sharded_df = Shards.deal(
        train_df.select(*features, "label"), rows_per_shard
    ).partitioned()

    def fit_and_save(kind: str) -> PipelineModel:
        model = fit_classifier(sharded_df, kind, features, num_classes)
        model.save(f"{output_dir}/{kind}")
        return model

    with ThreadPoolExecutor(len(kinds)) as pool:
        return dict(zip(kinds, pool.map(fit_and_save, kinds)))


def classify(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted`` class and its estimated probability as ``confidence``."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        probs = vector_to_array(col("probability"))
    else:
        scores = [
            vector_to_array(col(name))[1]
            for name in scored.columns
            if name.startswith("probability_")
        ]
        probs = array(
            *[
                coalesce(try_divide(score, add_up(scores)), lit(1 / len(scores)))
                for score in scores
            ]
        )
    confidence = array_max("_chances")
    predicted = (array_position("_chances", confidence) - 1).cast("int")
    return scored.withColumn("_chances", probs).select(
        *df.columns, predicted.alias("predicted"), confidence.alias("confidence")
    )
