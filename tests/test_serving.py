"""Tests for request and response payloads, inference graphs, routing and outlier scores. All payloads are synthetic."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size, transform

from tests.measures import mahalanobis
from tests.support import at, collect_column, get_data_dir, make_df, collect_rows
from tidemill.jobs.inference import score_with_graph, score_with_model
from tidemill.operators.serving import outliers, units
from tidemill.operators.serving.feedback import attribute_feedback
from tidemill.operators.serving.graph import Unit, build_graph
from tidemill.operators.serving.requests import FEATURES, with_request, with_response
from tidemill.operators.serving.routing import ab_branch
from tidemill.operators.serving.user_units import user_unit
from tidemill.plans import serving
from tidemill.sources.tables import SCHEMAS

ROW = [1, 2, 3, 4, 5, 6]
REQUEST = {"data": {"ndarray": [ROW]}}


def make_prediction_log(*requests, response=None):
    payloads = [
        request if isinstance(request, str | None) else json.dumps(request)
        for request in requests
    ]
    common = {"client_id": "c", "ts": at(0), "response": json.dumps(response)}
    rows = [
        {**common, "log_id": index, "puid": f"p{index}", "request": payload}
        for index, payload in enumerate(payloads)
    ]
    return make_df(SCHEMAS["prediction_log"], rows)


def responses(scored_df):
    return [
        payload and json.loads(payload)
        for payload in collect_column(scored_df, "response", "log_id")
    ]


def make_constant_unit(name, *values, **unit_kwargs):
    output = lit([float(value) for value in values])
    return Unit(
        name, predict=lambda matrix: transform(matrix, lambda _: output), **unit_kwargs
    )


def test_only_well_formed_numeric_matrices_are_valid():
    valid_requests = [
        {"data": {"tensor": {"shape": [2, 6], "values": ROW * 2}}},
        {"data": {"tensor": None, "ndarray": [ROW, ROW]}, "meta": 7},
    ]
    invalid_requests = [
        None,
        json.dumps(REQUEST)[:-1],
        json.dumps(REQUEST) + " trailing",
        {"strData": "text"},
        {"data": {"tensor": {"shape": [2, 6], "values": ROW}, "ndarray": [ROW]}},
        *[{"data": {"ndarray": rows}} for rows in ([], ROW, [ROW, ROW[1:]])],
        *[
            {"data": {"ndarray": [[value, *ROW[1:]]]}}
            for value in ("1", None, True, [1], math.nan)
        ],
    ]
    requests_df = with_request(make_prediction_log(*valid_requests, *invalid_requests))
    assert collect_column(requests_df, "matrix", "log_id") == [[ROW, ROW]] * 2 + [
        None
    ] * len(invalid_requests)
    assert requests_df.where("problem IS NOT NULL").count() == len(invalid_requests)


def test_every_logged_request_is_either_parsed_or_rejected(spark):
    data_dir = get_data_dir("sf0.001")
    parsed_ids, rejected_ids = (
        set(collect_column(query(spark, data_dir), "log_id"))
        for query in (serving.prediction_instances, serving.unusable_requests)
    )
    assert rejected_ids and not parsed_ids & rejected_ids
    assert (
        len(parsed_ids | rejected_ids)
        == serving.ab_test_routing(spark, data_dir).count()
    )


def test_ensemble_averages_model_outputs():
    graph = Unit(
        "mean",
        [
            make_constant_unit("a", 1, 1),
            make_constant_unit("b", 1, 0.5),
            make_constant_unit("c", 2.2, 0.9),
        ],
        combine=units.average,
    )
    (response,) = responses(score_with_graph(make_prediction_log(REQUEST), graph))
    assert response["data"] == {
        "names": ["t:0", "t:1"],
        "ndarray": [pytest.approx([1.4, 0.8])],
    }


def test_output_shape_mismatch_fails_request():
    scored_df = score_with_graph(
        make_prediction_log(REQUEST, None),
        Unit(
            "mean",
            [make_constant_unit("a", 1), make_constant_unit("b", 1, 2)],
            combine=units.average,
        ),
    )
    assert collect_rows(
        scored_df.orderBy("log_id"), "outcome", "problem", "response"
    ) == [
        ("failed", "mean cannot combine outputs of different shapes", None),
        ("unusable", "the request is not JSON", None),
    ]


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: Unit("empty"), "either children or a model"),
        (
            lambda: Unit(
                "root", [make_constant_unit("twin", 1), make_constant_unit("twin", 2)]
            ),
            "not unique",
        ),
        (
            lambda: Unit(
                "root",
                [
                    make_constant_unit("a", 1, width=1),
                    make_constant_unit("b", 1, 2, width=2),
                ],
                combine=units.average,
            ),
            "widths",
        ),
        (lambda: build_graph({"name": "root", "kind": "mystery"}), "unknown kind"),
        (lambda: build_graph({"name": "root", "kind": "ab_test"}), "needs a ratio"),
        (lambda: ab_branch(0.5, branches=3), "exactly two"),
    ],
)
def test_invalid_graphs_are_rejected(build, complaint):
    with pytest.raises(ValueError, match=complaint):
        build()


def test_response_includes_route_and_upstream_tags_take_precedence():
    children = [
        make_constant_unit("a", 1, tags={"skipped": "a"}),
        make_constant_unit("b", 2, tags={"owner": "b", "sdk": "b", "rows": size}),
    ]
    graph = Unit(
        "pick", children, route=units.recorded_route("pick"), tags={"owner": "pick"}
    )
    log_df = make_prediction_log(
        {**REQUEST, "meta": {"tags": {"sdk": {"version": 2}}}},
        response={"meta": {"routing": {"pick": 1}}},
    )
    (response,) = responses(score_with_graph(log_df, graph))
    expected_tags = {"sdk": {"version": 2}, "owner": "pick", "rows": 1}
    assert response["meta"] == {
        "puid": "p0",
        "routing": {"pick": 1},
        "tags": expected_tags,
    }
    assert response["data"]["ndarray"] == [[2]]


def test_graph_built_from_config_runs_custom_python_units():
    unit_factories = {
        "by_size": lambda _: {
            "route": units.numpy_router(lambda matrix: len(matrix) - 1),
            "transform_output": units.numpy_transform(np.negative, row_wise=True),
        },
        "total": lambda config: {
            "predict": units.numpy_transform(
                lambda matrix: [[config["factor"] * matrix.sum()]]
            )
        },
    }
    children = [
        {"name": f"times_{factor}", "kind": "total", "factor": factor}
        for factor in (1, 10)
    ]
    graph = build_graph(
        {"name": "root", "kind": "by_size", "children": children}, unit_factories
    )
    log_df = make_prediction_log(
        *[{"data": {"ndarray": [ROW] * count}} for count in (1, 0, 2, 3)]
    ).coalesce(1)
    assert collect_rows(
        score_with_graph(log_df, graph).orderBy("log_id"), "output", "models", "outcome"
    ) == [
        ([[-21]], ["times_1"], "scored"),
        (None, None, "unusable"),
        ([[-420]], ["times_10"], "scored"),
        (None, None, "failed"),
    ]


def test_feedback_is_attributed_by_route_and_out_of_range_branches_are_rejected():
    branches = [
        "1",
        "-1",
        "1.0",
        '"1"',
        "1e20",
        "2",
        "99999999999999999999",
        "-" + "9" * 50,
    ]
    common = {"client_id": "c", "ts": at(0), "request": json.dumps(REQUEST)}
    rows = [
        {
            **common,
            "log_id": index,
            "puid": f"p{index}",
            "response": '{"meta": {"routing": {"pick": %s}}}' % branch,
        }
        for index, branch in enumerate(branches)
    ]
    log_df = make_df(SCHEMAS["prediction_log"], rows)
    graph = Unit(
        "pick",
        [make_constant_unit("a", 1), make_constant_unit("b", 2)],
        route=units.recorded_route("pick"),
    )
    assert collect_column(score_with_graph(log_df, graph), "models", "log_id") == [
        ["b"],
        *[["a", "b"]] * 4,
        *[None] * 3,
    ]

    rewards = [("p0", 1.0), ("p0", math.nan), ("p1", 0.5), ("p6", 9.0), ("x", 9.0)]
    feedback_df = make_df("puid string, reward double", rewards)
    attributed_df = attribute_feedback(feedback_df, with_response(log_df), graph)
    assert sorted(collect_rows(attributed_df)) == [
        ("c", "a", 1, 0.5),
        ("c", "b", 3, 1.5),
        ("c", "pick", 3, 1.5),
    ]


def test_user_units_receive_and_can_override_feature_names():
    class NameLengthModel:
        class_names = ("letters",)

        def predict(self, matrix, names):
            return [[len("".join(names))]]

    class RowSumTransformer:
        feature_names = ("total",)

        def transform_input(self, matrix, names):
            return matrix.sum(axis=1, keepdims=True)

    class FeatureNameRouter:
        def route(self, matrix, names):
            return int("rename" in names)

    transformer_unit = user_unit(
        "renamer", RowSumTransformer(), [user_unit("second", NameLengthModel())]
    )
    graph = user_unit(
        "router",
        FeatureNameRouter(),
        [user_unit("first", NameLengthModel()), transformer_unit],
    )
    log_df = make_prediction_log(
        REQUEST,
        *[
            {"data": {"names": names, "ndarray": [ROW]}}
            for names in (["x", "yz"], ["rename"])
        ],
    )
    assert [
        response["data"] for response in responses(score_with_graph(log_df, graph))
    ] == [{"names": ["letters"], "ndarray": [[length]]} for length in (0, 3, 5)]


def test_model_response_format_matches_request_format():
    log_df = make_prediction_log(
        {"data": {"tensor": {"shape": [1, 6], "values": ROW}}}, REQUEST, None
    )
    tensor_response, ndarray_response, null_response = responses(
        score_with_model(log_df, units.MeanClassifier(threshold=3.5))
    )
    assert tensor_response["data"] == {
        "names": ["proba"],
        "tensor": {"shape": [1, 1], "values": [0.5]},
    }
    assert ndarray_response["data"] == {"names": ["proba"], "ndarray": [[0.5]]}
    assert null_response is None


def test_ab_split_matches_ratio_and_is_deterministic_per_id(spark):
    requests_df = spark.range(20_000).select(
        (col("id") % 10_000).cast("string").alias("puid")
    )
    branches = (
        requests_df.select("puid", ab_branch(0.3).alias("branch")).distinct().toPandas()
    )
    assert len(branches) == 10_000
    assert (branches["branch"] == 0).mean() == pytest.approx(0.3, abs=0.015)


def test_bandit_routes_five_percent_to_each_exploration_branch(spark):
    data_dir = get_data_dir("sf0.01")
    routes = (
        serving.bandit_routing(spark, data_dir).drop("log_id").distinct().toPandas()
    )
    best_branches = dict(
        collect_rows(
            serving.bandit_state(spark, data_dir).where("is_best"),
            "client_id",
            "branch",
        )
    )
    assert not routes.duplicated(["client_id", "puid"]).any()
    assert (routes["best_branch"] == routes["client_id"].map(best_branches)).all()
    traffic_shares = ((routes["branch"] - routes["best_branch"]) % 3).value_counts(
        normalize=True
    )
    assert traffic_shares.sort_index().tolist() == pytest.approx(
        [0.9, 0.05, 0.05], abs=0.02
    )


def test_outlier_scores_match_mahalanobis_reference(spark):
    data_dir = get_data_dir("sf0.001")
    scored_df = serving.prediction_instances(spark, data_dir).join(
        serving.outlier_scores(spark, data_dir), ["log_id", "position"]
    )
    scored_pdf = scored_df.toPandas()
    features = scored_pdf[list(FEATURES)].to_numpy()
    np.testing.assert_allclose(
        scored_pdf["outlier_score"], mahalanobis(features, features), rtol=1e-8
    )


def test_running_scores_are_stable_at_large_offsets_and_respect_weight_cap():
    def make_batch(first_id, values):
        rows = [
            ("c", first_id + index, 0, 1e9 + value)
            for index, value in enumerate(values)
        ]
        return make_df("client_id string, log_id long, position int, x double", rows)

    _, moments = outliers.running_outlier_scores(
        make_batch(0, [-1, 1] * 10), None, ["x"]
    )
    capped_moments = outliers.cap_moment_weights(moments, 5)
    scores_df, _ = outliers.running_outlier_scores(
        make_batch(20, [10]), capped_moments, ["x"], min_history=2
    )
    assert collect_rows(scores_df, "history", "outlier_score") == [
        pytest.approx((5, 100 / 1.25))
    ]


@pytest.mark.parametrize(
    ("values", "expected"), [([1], [0]), ([2, 2], [0, 0]), ([1, 2, 3], [1, 0, 1])]
)
def test_outlier_scores_ignore_zero_variance_components(values, expected):
    df = make_df("x double, y double", [(value, 5) for value in values])
    assert collect_column(
        outliers.outlier_scores(df, ["x", "y"]), "outlier_score"
    ) == pytest.approx(expected)
