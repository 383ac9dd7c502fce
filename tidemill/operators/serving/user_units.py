"""Adapter for using user-defined Python objects as inference graph units, with example implementations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidemill.operators.serving.graph import Unit
from tidemill.operators.serving.units import numpy_router, numpy_transform

_WRAPPERS = {
    "transform_input": numpy_transform,
    "route": numpy_router,
    "predict": numpy_transform,
    "transform_output": numpy_transform,
}


def user_unit(name: str, implementation: object, children: Sequence[Unit] = ()) -> Unit:
    """Build a unit from an object's ``transform_input``, ``route``, ``predict`` and ``transform_output`` methods.

    Each method is optional and receives one request's matrix and its list of column names, which may be empty. If
    defined, ``feature_names`` names the columns passed to the children and ``class_names`` those returned to the parent.
    """
    steps = {
        method_name: wrap(getattr(implementation, method_name), with_names=True)
        for method_name, wrap in _WRAPPERS.items()
        if hasattr(implementation, method_name)
    }
    column_names = {
        attr: getattr(implementation, attr, None)
        for attr in ("feature_names", "class_names")
    }
    return Unit(name, children, **steps, **column_names)


class MinMaxScaler:
    """Input transformer that scales a request's whole matrix to [0, 1]. A constant matrix becomes all zeros."""

    def transform_input(self, matrix: np.ndarray, names: list[str]) -> np.ndarray:
        return (matrix - matrix.min()) / (np.ptp(matrix) or 1)


class ArgmaxRouter:
    """Router that selects child 0 if the first column contains the matrix's maximum, and child 1 otherwise."""

    def route(self, matrix: np.ndarray, names: list[str]) -> int:
        return int(matrix[:, 0].max() < matrix.max())


@dataclass(frozen=True)
class ColumnModel:
    """Model that returns the selected columns of its input."""

    columns: Sequence[int]

    def predict(self, matrix: np.ndarray, names: list[str]) -> np.ndarray:
        return matrix[:, self.columns]


@dataclass(frozen=True)
class Softmax:
    """Output transformer that converts each row to probabilities using softmax."""

    class_names: Sequence[str]

    def transform_output(self, matrix: np.ndarray, names: list[str]) -> np.ndarray:
        exp_scores = np.exp(matrix - matrix.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)
