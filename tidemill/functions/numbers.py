"""Numeric column functions that safely handle overflow, division by zero and NaN comparisons."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    concat_ws,
    conv,
    exp,
    format_string,
    lit,
    ln,
    log10,
    log2,
    md5,
    nanvl,
    pmod,
    rint,
    signum,
    sqrt,
    substring,
    try_divide,
    when,
)

from tidemill.functions.columns import ColumnOrName, resolve_option, column, first_match

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, column(value))


def whole_below(value: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns a long, which saturates beyond 9e18."""
    nearest = rint(value)
    return when(nearest > value, nearest - 1).otherwise(nearest + 0.0)


def floor_to(value: ColumnOrName, multiple: float) -> Column:
    """Round down to a multiple of ``multiple``."""
    return whole_below(column(value) / multiple) * multiple


def round_to(value: ColumnOrName, multiple: float = 1.0) -> Column:
    """Round to the nearest multiple of ``multiple``, breaking ties toward positive infinity."""
    floored = floor_to(value, multiple)
    return when(column(value) - floored >= multiple / 2, floored + multiple).otherwise(
        floored
    )


def round_decimals(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero. Spark's ``round`` converts via a decimal string and is many times slower."""
    value, scale = column(value), 10.0**decimals
    return signum(value) * whole_below(F.abs(value) * scale + 0.5) / scale + 0.0


def round_significant(value: ColumnOrName, digits: int) -> Column:
    """Round to significant digits, so floating-point error from summation order does not affect rankings."""
    return format_string(f"%.{digits - 1}e", value).try_cast("double")


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, exact over the full long range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def clamp(
    value: ColumnOrName, low: float = -math.inf, high: float = math.inf
) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = column(value)
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def sigmoid(value: ColumnOrName) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-column(value)))


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of non-null values, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of non-null values, or null if it is empty."""
    return try_divide(array_sum(values), array_size(values))


def uniform_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is deterministic across task retries and reruns."""
    digest = md5(concat_ws(":", lit(str(seed)), *keys))
    return conv(substring(digest, 1, 13), 16, 10).cast("double") / float(16**13)


def _ieee_log(log_fn):
    """Wrap a Spark log function to return -inf for zero and NaN for negative values instead of null."""
    return (
        lambda value: when(value == 0, -math.inf)
        .when(value < 0, math.nan)
        .otherwise(log_fn(value))
    )


MATH_TRANSFORMS = {
    "scale": lambda value, factor: value * factor,
    "offset": lambda value, amount: value + amount,
    "negate": operator.neg,
    "absolute": F.abs,
    "invert": lambda value: try_divide(lit(1.0), value),
    "power": lambda value, exponent: nanvl(F.pow(value, exponent), lit(None)),
    "square_root": lambda value: when(value >= 0, sqrt(value)),
    "log": lambda value, base=10: log10(value) / math.log10(base),
    "ln": _ieee_log(ln),
    "log2": _ieee_log(log2),
    "log10": _ieee_log(log10),
    "exp": exp,
    "floor": whole_below,
    "ceil": lambda value: 0.0 - whole_below(-value),
    "round": round_to,
    "clamp": clamp,
    "clamp_min": lambda value, low: clamp(value, low=low),
    "clamp_max": lambda value, high: clamp(value, high=high),
    "scale_to_seconds": lambda value, step, seconds: value
    * (seconds / step.total_seconds()),
    "default": lambda value, default=0.0: coalesce(value, lit(default)),
    "is_non_null": lambda value: value.isNotNull().cast("double"),
}


def apply_math(value: ColumnOrName, name: str, *args) -> Column:
    """Apply a panel value transform from ``MATH_TRANSFORMS`` by name."""
    return resolve_option(MATH_TRANSFORMS, name, "function")(column(value), *args)


def map_value_to_text(
    value: ColumnOrName,
    values: Mapping[float, str] | None = None,
    ranges: Sequence[tuple[float, float, str]] = (),
    null_text: str = "no value",
    otherwise: str | None = None,
) -> Column:
    """Return the first matching text, checking exact values before inclusive ``(low, high, text)`` ranges."""
    value = column(value)
    cases = [(value.isNull(), null_text)]
    cases += [(value == exact, text) for exact, text in (values or {}).items()]
    cases += [(value.between(low, high), text) for low, high, text in ranges]
    return first_match(cases, otherwise)


def threshold_level(value: ColumnOrName, thresholds: Sequence[float]) -> Column:
    """Count the thresholds that the value meets or exceeds."""
    return sum(
        ((column(value) >= threshold).cast("int") for threshold in thresholds), lit(0)
    )
