"""Parse model serving request logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, lit, posexplode

from tidemill.functions.columns import optimization_barrier, first_match, alias_columns
from tidemill.functions.messages import (
    detect_data_format,
    extract_matrix,
    extract_column_names,
    parse_message,
    extract_routing,
)

FEATURES = ("f1", "f2", "f3", "f4", "f5", "f6")


def with_request(log: DataFrame, width: int = len(FEATURES)) -> DataFrame:
    """Parse each request and add its ``matrix``, number of ``instances``, ``form``, column ``names`` and ``tags``.

    Requests without a valid matrix are retained, with 0 instances and the reason in ``problem``.
    """
    message = col("_message")
    matrix = col("matrix")
    error_cases = [
        (message.isNull(), "the request is not JSON"),
        (detect_data_format(message).isNull(), "the request has no numeric data"),
        (matrix.isNull(), f"the data is not a matrix of finite numbers, {width} wide"),
    ]
    parsed = log.withColumn("_message", optimization_barrier(parse_message("request")))
    parsed = parsed.withColumn(
        "matrix", optimization_barrier(extract_matrix(message, width))
    )
    metadata_columns = {
        "instances": coalesce(array_size(matrix), lit(0)),
        "form": detect_data_format(message),
        "names": extract_column_names(message),
        "tags": message["meta"]["tags"],
        "problem": first_match(error_cases),
    }
    return parsed.withColumns(metadata_columns).drop("_message")


def with_response(log: DataFrame, width: int | None = None) -> DataFrame:
    """Add the response's ``routing`` and, if ``width`` is set, its matrix as ``outputs``. Both are null if malformed."""
    message = col("_message")
    parsed = log.withColumn("_message", optimization_barrier(parse_message("response")))
    if width is not None:
        parsed = parsed.withColumn(
            "outputs", optimization_barrier(extract_matrix(message, width))
        )
    return parsed.withColumn("routing", extract_routing("response", message)).drop(
        "_message"
    )


def unusable(requests: DataFrame) -> DataFrame:
    """Return the rejected requests, with the reason in ``problem``."""
    return requests.filter(col("problem").isNotNull()).select(
        "log_id", "client_id", "puid", "problem"
    )


def instances(
    requests: DataFrame,
    keep: Sequence[str] = (),
    names: Sequence[str] = FEATURES,
    matrix: str = "matrix",
) -> DataFrame:
    """Explode the matrix to one row per ``log_id`` and ``position``, with the ``keep`` columns and a column per name."""
    exploded = requests.select(
        "log_id", posexplode(matrix).alias("position", "_row"), *keep
    )
    return exploded.select(
        "log_id",
        "position",
        *keep,
        *alias_columns({name: get("_row", index) for index, name in enumerate(names)}),
    )
