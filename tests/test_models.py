"""Finite-difference gradient checks and tests for classifier training, persistence and scoring."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from tests.support import collect_column, make_df
from tidemill.models import classifiers
from tidemill.sources.tables import read_table
from tidemill.storage import materialize


def assert_gradients(loss_fn, tensors, gradients):
    rng = np.random.default_rng(0)
    for name, gradient in gradients.items():
        direction = rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            loss_fn({**tensors, name: tensors[name] + step * direction})
            for step in (1e-6, -1e-6)
        )
        assert (gradient * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4, abs=1e-8
        ), name


def test_fit_classifier_warns_on_non_convergence():
    train_df = make_df(
        "x double, label int", [(0, 0), (1, 1), (2, 0), (9, 2)]
    ).coalesce(1)
    for kind in ("softmax", "mlp"):
        with pytest.warns(RuntimeWarning, match=f"{kind} fit did not converge"):
            classifiers.fit_classifier(train_df, kind, ["x"], 3, max_iterations=2)


def test_saved_classifier_can_be_loaded_for_scoring(tmp_path):
    train_df = make_df("x double, label int", [(0, 0), (1, 0), (9, 2), (10, 2)])
    classifiers.save_classifiers(train_df, ["x"], 3, str(tmp_path), kinds=["logistic"])
    predictions_df = classifiers.classify(
        train_df.drop("label"), PipelineModel.load(f"{tmp_path}/logistic")
    )
    assert collect_column(predictions_df, "predicted", "x") == [0, 0, 2, 2]


@pytest.mark.parametrize("kind", classifiers.CLASSIFIER_KINDS)
def test_classifiers_handle_single_class_training_data(kind):
    train_df = make_df("x double, label int", [(0, 0), (1, 0)]).coalesce(1)
    predictions_df = classifiers.classify(
        train_df, classifiers.fit_classifier(train_df, kind, ["x"], 3)
    )
    assert collect_column(
        predictions_df.filter("confidence BETWEEN 0.5 AND 1"), "predicted"
    ) == [0, 0]
