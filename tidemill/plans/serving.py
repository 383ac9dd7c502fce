"""Queries over the prediction log and prediction feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    lit,
    posexplode,
)

from tidemill.jobs.inference import (
    score_with_graph,
    score_with_model,
    write_predictions,
)
from tidemill.operators.evaluation import classifier_quality
from tidemill.operators.serving import feedback, outliers
from tidemill.operators.serving.graph import build_graph
from tidemill.operators.serving.requests import (
    FEATURES,
    instances,
    unusable,
    with_request,
    with_response,
)
from tidemill.operators.serving.routing import Bandit, ab_branch
from tidemill.operators.serving.units import MeanClassifier
from tidemill.operators.serving.user_units import (
    ColumnModel,
    MinMaxScaler,
    ArgmaxRouter,
    Softmax,
    user_unit,
)
from tidemill.plans.inputs import (
    CLASSES,
    LAST_DAY_START,
    SERVED_GRAPH,
    read_logged_messages,
)
from tidemill.sources.tables import read_table
from tidemill.storage import materialize, create_scratch_folder


def prediction_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features of each instance in every valid request."""
    return instances(
        with_request(read_logged_messages(spark, folder)),
        keep=["client_id", "puid", "ts", "form"],
    )


def unusable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests with no valid instances, including the rejection reason so the client can fix them."""
    return unusable(with_request(read_logged_messages(spark, folder)))


def inference_graph_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore each instance along its logged route through the inference graph and list the models used."""
    predictions_df = score_with_graph(
        read_logged_messages(spark, folder), build_graph(SERVED_GRAPH)
    )
    stored_df = write_predictions(
        predictions_df, create_scratch_folder(spark, "responses")
    ).filter(col("outcome") != "unusable")
    scores = coalesce(
        flatten("output"), array_repeat(lit(None).cast("double"), "instances")
    )
    exploded_df = stored_df.select(
        "log_id", "puid", "models", posexplode(scores).alias("position", "score")
    )
    return exploded_df.select(
        "log_id", "position", "puid", "score", array_join("models", ",").alias("models")
    )


def user_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each instance with a user-defined Python model fitted on data before the last day."""
    log_df = read_logged_messages(spark, folder)
    model = MeanClassifier.fit(
        instances(with_request(log_df.filter(col("ts") < LAST_DAY_START))), FEATURES
    )
    stored_df = write_predictions(
        score_with_model(log_df, model), create_scratch_folder(spark, "responses")
    )
    return instances(stored_df, names=model.class_names, matrix="output")


def user_unit_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Score each instance with a graph of user-defined Python units that routes requests by argmax."""
    softmax = Softmax(class_names=("p0", "p1", "p2"))
    models = [
        user_unit("front", ColumnModel([0, 1, 2])),
        user_unit("back", ColumnModel([3, 4, 5])),
    ]
    scaler_unit = user_unit(
        "scaler", MinMaxScaler(), [user_unit("router", ArgmaxRouter(), models)]
    )
    predictions_df = score_with_graph(
        read_logged_messages(spark, folder),
        user_unit("softmax", softmax, [scaler_unit]),
    )
    stored_df = with_response(
        write_predictions(predictions_df, create_scratch_folder(spark, "responses"))
    )
    routed_df = stored_df.withColumn("branch", col("routing")["router"].cast("int"))
    return instances(
        routed_df, keep=["branch"], names=softmax.class_names, matrix="output"
    )


def ab_test_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each request to a branch of a 50/50 A/B test."""
    return read_table(spark, folder, "prediction_log").select(
        "log_id", "client_id", "puid", ab_branch(0.5).alias("branch")
    )


def bandit_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-client feedback statistics for the bandit's three branches and flag the best branch."""
    bandit = Bandit()
    decisions_df = bandit.decisions(read_logged_messages(spark, folder))
    matched_df = feedback.with_first_request(
        read_table(spark, folder, "prediction_feedback").drop("ts"), decisions_df
    )
    return bandit.state(
        bandit.credits(matched_df), read_table(spark, folder, "prediction_log")
    )


def bandit_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route each request to its client's best branch, except when the bandit explores."""
    requests_df = read_table(spark, folder, "prediction_log").select(
        "log_id", "client_id", "puid"
    )
    return Bandit().route(requests_df, bandit_state(spark, folder))


def feedback_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate feedback counts and rewards by client and inference graph unit."""
    responses_df = with_response(read_logged_messages(spark, folder))
    return feedback.attribute_feedback(
        read_table(spark, folder, "prediction_feedback"),
        responses_df,
        build_graph(SERVED_GRAPH),
    )


def served_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-vs-rest metrics for class 0 by client and A/B test arm, using feedback labels as ground truth."""
    messages_df = with_response(
        with_request(read_logged_messages(spark, folder)), CLASSES
    ).withColumn("arm", col("routing")["ab"])
    feedback_df = read_table(spark, folder, "prediction_feedback")
    labelled_df = feedback.labelled_instances(
        messages_df,
        feedback_df,
        CLASSES,
        keep=["client_id", "arm", "outputs", "instances"],
    )
    scored_df = labelled_df.filter(
        col("arm").isin(0, 1) & (array_size("outputs") == col("instances"))
    ).select(
        "client_id",
        col("arm").cast("int"),
        (col("label") == 0).cast("int").alias("label"),
        get("outputs", "position")[0].alias("score"),
    )
    return classifier_quality(scored_df, ["client_id", "arm"])


def outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each instance by its distance from the other instances along the top three principal components."""
    instances_df = materialize(
        instances(with_request(read_logged_messages(spark, folder)))
    )
    return outliers.outlier_scores(instances_df, FEATURES).select(
        "log_id", "position", "outlier_score"
    )
