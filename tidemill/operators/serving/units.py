"""Operations for inference graph units, as functions that map a request's matrix column to another column.

The built-in operations run in the JVM. ``numpy_transform`` and ``numpy_router`` wrap user code in Arrow UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    flatten,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from tidemill.functions.columns import add_up, all_of
from tidemill.functions.messages import MATRIX_TYPE
from tidemill.functions.numbers import array_mean, sigmoid

MatrixFunction = Callable[[Column], Column]


def rescale(matrix: Column) -> Column:
    """Min-max scale a request's whole matrix to [0, 1]. A constant matrix becomes all zeros."""
    cells = flatten(matrix)
    repeated_bounds = array_repeat(
        array(array_min(cells), array_max(cells)), array_size(matrix)
    )

    def scale_row(row: Column, bounds: Column) -> Column:
        return transform(
            row,
            lambda cell: coalesce(
                try_divide(cell - bounds[0], bounds[1] - bounds[0]), lit(0.0)
            ),
        )

    return zip_with(matrix, repeated_bounds, scale_row)


def mean_threshold(threshold: float) -> MatrixFunction:
    """Return a model that scores each instance as ``sigmoid(mean - threshold)``."""
    return lambda matrix: transform(
        matrix, lambda row: array(sigmoid(array_mean(row) - threshold))
    )


def average(outputs: Sequence[Column]) -> Column:
    """Return the element-wise mean of the matrices, or null if their shapes differ."""
    if not outputs:
        raise ValueError("an average needs at least one input")
    shapes = [transform(output, lambda row: array_size(row)) for output in outputs]
    total = reduce(lambda one, other: zip_with(one, other, _add_vectors), outputs)
    mean = transform(
        total, lambda row: transform(row, lambda cell: cell / len(outputs))
    )
    return when(all_of(shape == shapes[0] for shape in shapes[1:]), mean)


def _add_vectors(one: Column, other: Column) -> Column:
    return zip_with(one, other, lambda left, right: left + right)


def recorded_route(unit_name: str) -> MatrixFunction:
    """Return a router that replays the branch logged for the unit in the ``routing`` column."""
    return lambda _: col("routing")[unit_name]


def numpy_transform(
    function: Callable[..., np.ndarray],
    row_wise: bool = False,
    with_names: bool = False,
) -> MatrixFunction:
    """Wrap a function that maps one 2-D array to another as a UDF over each request's matrix.

    With ``with_names``, the function also receives the request's column names. Set ``row_wise`` if it processes rows
    independently and needs no names: it is then called once per batch instead of once per request.
    """

    @arrow_udf(MATRIX_TYPE)
    def transform_udf(*columns: pa.Array) -> pa.Array:
        matrices = columns[0]
        row_counts = matrices.value_lengths().fill_null(0).to_numpy().copy()
        if not row_counts.any():
            return matrices
        if row_wise:
            output = np.asarray(function(_stack_matrices(matrices)), dtype=float)
        else:
            results = [
                np.asarray(function(*args), dtype=float)
                for args in _iter_request_args(*columns)
            ]
            row_counts[row_counts > 0], output = [
                len(result) for result in results
            ], np.concatenate(results)
        if output.ndim != 2 or len(output) != row_counts.sum():
            raise ValueError(
                f"expected a matrix of {row_counts.sum()} rows, but the function returned shape {output.shape}"
            )
        rows = pa.ListArray.from_arrays(
            np.arange(len(output) + 1) * output.shape[1],
            pa.array(output.ravel(), from_pandas=True),
        )
        return pa.ListArray.from_arrays(
            np.append(0, row_counts.cumsum()), rows, mask=matrices.is_null()
        )

    return _matrix_function(transform_udf, with_names)


def numpy_router(
    function: Callable[..., int], with_names: bool = False
) -> MatrixFunction:
    """Wrap a function that maps a request's matrix to a child index, or -1 for all children, as a UDF.

    With ``with_names``, the function also receives the request's column names.
    """

    @arrow_udf("long")
    def route_udf(*columns: pa.Array) -> pa.Array:
        branches = starmap(function, _iter_request_args(*columns))
        row_counts = columns[0].value_lengths().to_pylist()
        return pa.array(
            [next(branches) if row_count else None for row_count in row_counts],
            pa.int64(),
        )

    return _matrix_function(route_udf, with_names)


def _matrix_function(udf: Callable[..., Column], with_names: bool) -> MatrixFunction:
    return (lambda matrix: udf(matrix, "names")) if with_names else udf


def _stack_matrices(matrices: pa.Array) -> np.ndarray:
    rows = matrices.flatten()
    return (
        rows.flatten()
        .to_numpy(zero_copy_only=False, writable=True)
        .reshape(len(rows), -1)
    )


def _iter_request_args(matrices: pa.Array, *name_columns: pa.Array) -> Iterator[tuple]:
    """Iterate over the user function's arguments for each request, skipping null and empty matrices."""
    row_counts = matrices.value_lengths().fill_null(0).to_numpy()
    arrays = (
        np.split(_stack_matrices(matrices), row_counts[row_counts > 0].cumsum()[:-1])
        if row_counts.any()
        else []
    )
    return zip(
        arrays,
        *[
            [names or [] for names in column.filter(row_counts > 0).to_pylist()]
            for column in name_columns
        ],
    )


class Model(Protocol):
    """Interface for a user-defined model. An optional ``class_names`` attribute names its output columns."""

    def predict(self, features: np.ndarray, names: Sequence[str]) -> np.ndarray:
        """Return one row of predictions for each row of features."""


def apply_model(
    requests_df: DataFrame, model: Model, names: Sequence[str]
) -> DataFrame:
    """Add the model's ``output`` matrix to each request."""
    predict = numpy_transform(
        lambda features: model.predict(features, names), row_wise=True
    )
    return requests_df.withColumn("output", predict(col("matrix")))


@dataclass(frozen=True)
class MeanClassifier:
    """Example user-defined model that predicts the probability ``sigmoid(mean - threshold)`` for each instance."""

    threshold: float
    class_names = ("proba",)

    @classmethod
    def fit(
        cls, training_df: DataFrame, names: Sequence[str], shift: float = 0.0
    ) -> MeanClassifier:
        """Set the threshold to the training mean plus ``shift``. Without training values, all outputs are null."""
        mean = training_df.agg(avg(add_up(map(col, names)) / len(names))).first()[0]
        return cls(np.nan if mean is None else mean + shift)

    def predict(self, features: np.ndarray, names: Sequence[str]) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, self.threshold - features.mean(axis=1, keepdims=True))
        )
