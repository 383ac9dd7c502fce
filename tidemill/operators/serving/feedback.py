"""Join delayed feedback to the requests it refers to."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, explode, get, lit

from tidemill.functions.columns import any_of, matching_labels
from tidemill.functions.numbers import finite_or_null
from tidemill.operators.relational import earliest_rows, latest_rows, lookup_join
from tidemill.operators.serving.graph import Unit, is_invalid_route, routes_to_child
from tidemill.operators.serving.requests import instances


def with_first_request(feedback: DataFrame, requests: DataFrame) -> DataFrame:
    """Join feedback to the first logged request with the same ``puid``, dropping unmatched feedback."""
    # Force a sort-merge join: both sides grow with the log, but Spark would broadcast one based on its compressed size.
    first_requests = earliest_rows(requests, ["puid"], "log_id").hint("merge")
    return lookup_join(feedback.dropna(subset="puid"), first_requests, ["puid"])


def attribute_feedback(
    feedback: DataFrame, responses: DataFrame, root: Unit
) -> DataFrame:
    """Aggregate ``feedbacks`` and ``reward_sum`` per client and unit, over requests whose logged route includes it.

    Feedback for a route that does not exist in the tree is not attributed to any unit.
    """
    rewards = feedback.groupBy("puid").agg(
        count("*").alias("feedbacks"),
        F.sum(coalesce(finite_or_null("reward"), lit(0.0))).alias("reward_sum"),
    )
    routed = with_first_request(
        rewards, responses.select("log_id", "puid", "client_id", "routing")
    )
    unit_conditions = list(_walk_units(root, lit(True)))
    has_invalid_route = any_of(
        reached & is_invalid_route(_logged_route(unit), unit)
        for unit, reached in unit_conditions
        if unit.children
    )
    attributed_unit = explode(
        matching_labels({unit.name: reached for unit, reached in unit_conditions})
    )
    return (
        routed.filter(~has_invalid_route)
        .withColumn("unit", attributed_unit)
        .groupBy("client_id", "unit")
        .agg(
            F.sum("feedbacks").alias("feedbacks"),
            F.sum("reward_sum").alias("reward_sum"),
        )
    )


def _logged_route(unit: Unit) -> Column:
    return col("routing")[unit.name]


def _walk_units(unit: Unit, reached: Column) -> Iterator[tuple[Unit, Column]]:
    yield unit, reached
    for index, child in enumerate(unit.children):
        yield from _walk_units(
            child, reached & routes_to_child(_logged_route(unit), index)
        )


def labelled_instances(
    requests: DataFrame, feedback: DataFrame, num_classes: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the instances of each ``puid``'s first request, with a ``label`` from the latest ground truth feedback.

    Ground truth whose length differs from the request's is ignored, as are labels outside ``[0, num_classes)``.
    """
    ground_truth = latest_rows(
        feedback.select("puid", "feedback_id", "truth").dropna(),
        ["puid"],
        "feedback_id",
    )
    joined = with_first_request(
        ground_truth, requests.select("log_id", "puid", "matrix", *keep)
    )
    same_length = joined.filter(array_size("truth") == array_size("matrix"))
    labelled = (
        instances(same_length, [*keep, "truth"])
        .withColumn("label", get("truth", "position"))
        .drop("truth")
    )
    return labelled.filter(col("label").between(0, num_classes - 1))
