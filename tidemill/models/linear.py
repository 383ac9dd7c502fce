"""The linear component of the click model, fitted on its own to convergence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tidemill.functions.columns import alias_columns
from tidemill.operators.ordered import numbered
from tidemill.operators.relational import lookup_join
from tidemill.storage import materialize

BIAS = -1


def fit_linear(samples: DataFrame, l2: float = 0.0001) -> DataFrame:
    """Fit an L2-regularized logistic regression on parsed samples with a ``line_id``.

    Minimizes the mean log loss plus ``l2 / 2`` times the sum of squared weights. Returns each ``feature`` with its
    ``line_count`` and ``weight``; the bias is feature -1 and is regularized like the others. Spark ML distributes the
    samples but needs about 250 bytes per feature in a single process.
    """
    bias = struct(
        lit(0).alias("field"),
        lit(BIAS).cast("long").alias("feature"),
        lit(1.0).alias("value"),
    )
    tokens = samples.select("line_id", "label", inline(array_append("tokens", bias)))
    feature_values = materialize(
        tokens.groupBy("line_id", "label", "feature").agg(F.sum("value").alias("value"))
    )
    feature_counts = feature_values.groupBy("feature").agg(
        count("*").alias("line_count")
    )
    features = materialize(numbered(feature_counts, [], ["feature"], "number"))
    num_features, num_samples = features.agg(count("*"), F.max("line_count")).first()
    if num_features == 0:
        fitted = features.withColumn("weight", lit(0.0))
    else:
        fitted = features.join(
            _fit_weights(
                lookup_join(feature_values, features, ["feature"]),
                num_features,
                num_samples,
                l2,
            ),
            "number",
        )
    return fitted.select("feature", "line_count", "weight")


def _fit_weights(
    feature_values: DataFrame, num_features: int, num_samples: int, l2: float
) -> DataFrame:
    spark = feature_values.sparkSession
    entries = sort_array(
        collect_list(struct((col("number") - 1).alias("index"), "value"))
    )
    train_df = (
        feature_values.groupBy("line_id", "label")
        .agg(entries.alias("entries"))
        .select("label", "entries", lit(1.0).alias("mass"))
    )
    # Spark ML gives constant features, such as the bias, a zero coefficient. Two all-zero rows make every feature vary.
    # Their loss is constant, and their total weight equals that of the samples, which halves the objective.
    zero_rows = spark.range(2, numPartitions=1).select(
        col("id").cast("int"), array(), lit(num_samples / 2)
    )
    # Sparse vectors have no SQL constructor, but can be parsed from JSON without leaving the JVM.
    fields = {
        "type": lit(0),
        "size": lit(num_features),
        "indices": "entries.index",
        "values": "entries.value",
    }
    vector_struct = struct(*alias_columns(fields))
    vector = from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
    regression = LogisticRegression(
        regParam=l2 / 2,
        fitIntercept=False,
        standardization=False,
        weightCol="mass",
        maxIter=2000,
        tol=1e-6,
    )
    weights = regression.fit(
        materialize(
            train_df.union(zero_rows).withColumn("features", vector).drop("entries")
        )
    ).coefficients
    return spark.createDataFrame(
        pa.table(
            {"number": np.arange(1, num_features + 1), "weight": weights.toArray()}
        )
    )
