"""Parse and serialize the JSON request and response messages used in model serving.

A message has ``meta`` (``puid``, ``tags`` and ``routing``) and ``data``. The data is a matrix with one row per
instance, encoded as either a ``tensor`` with ``shape`` and flat ``values`` or an ``ndarray`` of nested lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    flatten,
    forall,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    json_array_length,
    lit,
    schema_of_variant,
    sequence,
    struct,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from tidemill.functions.columns import ColumnOrName, alias_columns

MATRIX_TYPE = "array<array<double>>"

# Read leaf fields as variants: a typed schema would coerce the string "1" to a number and a malformed tensor to null.
_MESSAGE_SCHEMA = (
    "data struct<names: variant, tensor: variant, ndarray: variant>, "
    "meta struct<routing: map<string, variant>, tags: map<string, variant>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_message(text: ColumnOrName) -> Column:
    """Parse a message, returning null unless the entire text is a single JSON value."""
    # from_json stops after the first value. Wrapping the text in an array also validates any trailing content.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(is_single_value, from_json(text, _MESSAGE_SCHEMA, _STRICT_JSON_OPTIONS))


def detect_data_format(message: Column) -> Column:
    """Return the data format, preferring ``tensor`` over ``ndarray``, or null if neither is present."""
    tensor = message["data"]["tensor"]
    ndarray = message["data"]["ndarray"]
    return when(_is_not_null(tensor), "tensor").when(_is_not_null(ndarray), "ndarray")


def extract_matrix(message: Column, width: int) -> Column:
    """Return the message's data if it is a non-empty matrix of finite numbers with ``width`` columns, else null."""
    tensor = message["data"]["tensor"]
    shape, values = (
        _cast_numeric_array(
            try_variant_get(tensor, f"$.{field}", "variant"), "array<double>"
        )
        for field in ("shape", "values")
    )

    def reshape(flat_values: Column) -> Column:
        size = array_size(flat_values)
        rows = transform(
            sequence(lit(1), size, lit(width)),
            lambda start: F.slice(flat_values, start, width),
        )
        return when(
            (size > 0) & (shape == array(size / width, lit(float(width)))), rows
        )

    def validate_matrix(rows: Column) -> Column:
        all_rows_valid = forall(
            rows, lambda row: (array_size(row) == width) & forall(row, isnotnull)
        )
        return when((array_size(rows) > 0) & all_rows_valid, rows)

    raw_matrix = when(_is_not_null(tensor), _bind_once(reshape, values)).otherwise(
        _cast_numeric_array(message["data"]["ndarray"], MATRIX_TYPE)
    )
    return _bind_once(validate_matrix, raw_matrix)


def extract_column_names(message: Column) -> Column:
    """Return the data's column names, or null if the message has no list of names."""
    return try_variant_get(message["data"]["names"], "$", "array<string>")


def extract_routing(text: ColumnOrName, message: Column) -> Column:
    """Return the message's routing map from unit name to child index. Non-integer values become null.

    Integers that overflow 64 bits become the maximum long, which is not a valid child index either. As variants they
    are indistinguishable from fractional numbers, so ``text`` is reparsed to check the original literal.
    """

    def parse_child_index(unit: Column, value: Column) -> Column:
        variant_type = schema_of_variant(value)
        raw_value = from_json(text, "meta struct<routing: map<string, string>>")[
            "meta"
        ]["routing"][unit]
        is_overflow = (variant_type != "STRING") & raw_value.rlike(r"\A-?[0-9]+\z")
        return when(variant_type == "BIGINT", try_variant_get(value, "$", "long")).when(
            is_overflow, 2**63 - 1
        )

    return transform_values(message["meta"]["routing"], parse_child_index)


def format_message(
    matrix: Column,
    form: Column,
    names: Sequence[str] | Column | None = None,
    **meta: ColumnOrName,
) -> Column:
    """Serialize a matrix as a JSON message in the data format given by ``form``.

    Column names default to ``t:0``, ``t:1``, ... unless ``names`` has one entry per column.
    """
    names = (
        names
        if isinstance(names, Column)
        else lit(list(names or ())).cast("array<string>")
    )
    first_row = get(matrix, 0)
    tensor = {
        "shape": array(array_size(matrix), array_size(first_row)),
        "values": flatten(matrix),
    }
    default_names = transform(first_row, lambda _, index: concat(lit("t:"), index))
    data = {
        "names": when(array_size(names) == array_size(first_row), names).otherwise(
            default_names
        ),
        "tensor": when(form == "tensor", struct(*alias_columns(tensor))),
        "ndarray": when(form == "ndarray", matrix),
    }
    return to_json(
        struct(
            struct(*alias_columns(meta)).alias("meta"),
            struct(*alias_columns(data)).alias("data"),
        )
    )


def _is_not_null(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)


def _cast_numeric_array(value: Column, data_type: str) -> Column:
    """Cast nested lists to ``data_type``, or null if any element is non-numeric. A plain cast would accept strings."""
    return when(
        ~to_json(value).rlike('["tfn{]'), try_variant_get(value, "$", data_type)
    )


def _bind_once(function, argument: Column) -> Column:
    """Apply ``function`` to ``argument``, evaluating the argument once no matter how often it is referenced."""
    return get(transform(array(argument), function), 0)
