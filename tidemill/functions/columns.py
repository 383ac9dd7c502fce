"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str
T = TypeVar("T")


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [column(value).alias(name) for name, value in columns.items()]


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def add_up(terms: Iterable[Column]) -> Column:
    """Sum one or more columns from left to right."""
    return reduce(operator.add, terms)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in mapping order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def stack_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator expression that emits one row per mapping. Values may be columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def optimization_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into every filter that references it."""
    return explode(array(expression))


def resolve_option(options: Mapping[str, T], name: str, option_kind: str) -> T:
    """Look up an option by name, raising a ValueError that lists the valid choices if it is unknown."""
    if name not in options:
        raise ValueError(
            f"unknown {option_kind} {name!r}; choose one of {', '.join(options)}"
        )
    return options[name]
