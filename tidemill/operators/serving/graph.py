"""Inference graphs: trees of transformers, routers, models and ensembles, applied to a DataFrame of requests.

The tree is traversed once to build column expressions. Scoring is then a single pass with no shuffle, and works on
both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    struct,
    transform,
    when,
)

from tidemill.functions.columns import (
    resolve_option,
    optimization_barrier,
    first_match,
    matching_labels,
    alias_columns,
)
from tidemill.operators.serving import units
from tidemill.operators.serving.routing import ab_branch
from tidemill.operators.serving.units import MatrixFunction

ALL_CHILDREN = -1


@dataclass(frozen=True)
class Unit:
    """A node in an inference graph.

    ``transform_input`` is applied to the request matrix first. A leaf then applies ``predict``. Any other unit runs the
    child selected by ``route``. If none is selected, it runs all children and merges their outputs with ``combine``,
    defaulting to the first child's output. ``transform_output`` is applied to the result. ``tags`` are added to the
    response and can be constants or functions of the unit's input. ``width`` optionally declares the number of output
    columns. ``feature_names`` and ``class_names`` name the columns passed downstream and returned, respectively. Each
    function can read the column names of its matrix from the ``names`` column.
    """

    name: str
    children: Sequence[Unit] = ()
    transform_input: MatrixFunction | None = None
    predict: MatrixFunction | None = None
    route: MatrixFunction | None = None
    combine: Callable[[Sequence[Column]], Column] | None = None
    transform_output: MatrixFunction | None = None
    tags: Mapping[str, Any] = field(default_factory=dict)
    width: int | None = None
    feature_names: Sequence[str] | None = None
    class_names: Sequence[str] | None = None

    def __post_init__(self) -> None:
        names = [unit.name for unit in self.walk()]
        if len(set(names)) < len(names):
            raise ValueError(f"the names of the units under {self.name} are not unique")
        if bool(self.children) == bool(self.predict):
            raise ValueError(f"unit {self.name} must have either children or a model")
        if not self.children and (self.route or self.combine):
            raise ValueError(f"unit {self.name} has no children to route to or combine")
        if self.combine and len({child.width for child in self.children} - {None}) > 1:
            raise ValueError(f"unit {self.name} combines outputs of different widths")

    def walk(self) -> Iterator[Unit]:
        """Yield this unit and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


# Unit kinds available in a configuration. Each maps the unit's settings to ``Unit`` fields.
UnitKind = Callable[[Mapping[str, Any]], Mapping[str, Any]]
BUILT_IN_KINDS: dict[str, UnitKind] = {
    "rescale": lambda settings: {"transform_input": units.rescale},
    "recorded_route": lambda settings: {
        "route": units.recorded_route(settings["name"])
    },
    "first_child": lambda settings: {"route": lambda _: lit(0)},
    "ab_test": lambda settings: {
        "route": _constant_router(
            ab_branch(settings.get("ratio"), len(settings.get("children", ())))
        )
    },
    "average": lambda settings: {"combine": units.average},
    "mean_threshold": lambda settings: {
        "predict": units.mean_threshold(settings["threshold"]),
        "width": 1,
    },
}


def _constant_router(route: Column) -> MatrixFunction:
    return lambda _: route


def build_graph(
    settings: Mapping[str, Any], kinds: Mapping[str, UnitKind] | None = None
) -> Unit:
    """Build a tree from nested ``name``, ``kind``, ``children`` and ``tags`` settings. ``kinds`` adds custom kinds."""
    unit_fields = resolve_option(
        {**BUILT_IN_KINDS, **(kinds or {})}, settings["kind"], "kind of unit"
    )(settings)
    children = [build_graph(child, kinds) for child in settings.get("children", ())]
    return Unit(
        settings["name"], children, **{"tags": settings.get("tags", {}), **unit_fields}
    )


def routes_to_child(route: Column, index: int) -> Column:
    """Return whether ``route`` sends a request to the child at ``index``."""
    return coalesce(route, lit(ALL_CHILDREN)).isin(ALL_CHILDREN, index)


def is_invalid_route(route: Column, unit: Unit) -> Column:
    """Return whether ``route`` refers to a child that the unit does not have."""
    return route.isNotNull() & ~route.between(ALL_CHILDREN, len(unit.children) - 1)


def score_graph(requests: DataFrame, root: Unit) -> DataFrame:
    """Run the inference graph on requests parsed by ``with_request``.

    Adds the ``output``, its column ``names``, the ``models`` that ran, and the ``route`` taken. Tags from the visited
    units are merged into ``tags``; on conflict, the request's tag takes precedence, then that of the first unit
    visited. A failed request gets an error in ``problem``, and null ``output`` and ``models``.
    """
    traversal = _GraphTraversal(requests.withColumn("_request_names", col("names")))
    output, names = traversal.visit(root, col("matrix"), col("_request_names"))
    error = coalesce("problem", first_match(traversal.failures))
    result = {
        "problem": error,
        "output": when(error.isNull(), output),
        "names": names,
        "models": when(error.isNull(), matching_labels(traversal.models)),
        "route": _non_null_map(traversal.choices, "long"),
        "tags": _merge_tags(col("tags"), traversal.tags),
    }
    scored = traversal.rows.withColumn(
        "_result", optimization_barrier(struct(*alias_columns(result)))
    )
    return scored.select(
        *[name for name in requests.columns if name not in result], "_result.*"
    )


@dataclass
class _GraphTraversal:
    """Expressions accumulated while traversing the tree. A unit's input is null for requests that do not reach it."""

    rows: DataFrame
    models: dict[str, Column] = field(default_factory=dict)
    choices: dict[str, Column] = field(default_factory=dict)
    tags: dict[str, list[Column]] = field(default_factory=dict)
    failures: list[tuple[Column, str]] = field(default_factory=list)
    steps: int = 0

    def visit(self, unit: Unit, matrix: Column, names: Column) -> tuple[Column, Column]:
        """Build the unit's expressions and return its output matrix and column names."""
        reached = matrix.isNotNull()
        for key, value in unit.tags.items():
            self.tags.setdefault(key, []).append(
                when(reached, value(matrix) if callable(value) else value)
            )
        if unit.transform_input:
            matrix = self._step(unit.transform_input(matrix), names)
        if unit.feature_names:
            names = lit(list(unit.feature_names))
        if unit.predict:
            self.models[unit.name] = reached
            output = self._step(unit.predict(matrix), names)
            names = lit(None).cast("array<string>")
        else:
            output, names = self._visit_children(unit, matrix, names, reached)
        if unit.transform_output:
            output = self._step(unit.transform_output(output), names)
        error_message = (
            "cannot combine outputs of different shapes"
            if unit.combine
            else "gave no output"
        )
        self.failures.append(
            (reached & output.isNull(), f"{unit.name} {error_message}")
        )
        return output, lit(list(unit.class_names)) if unit.class_names else names

    def _visit_children(
        self, unit: Unit, matrix: Column, names: Column, reached: Column
    ) -> tuple[Column, Column]:
        route = lit(ALL_CHILDREN)
        if unit.route:
            route_expr = when(reached, coalesce(unit.route(matrix), route))
            route = self.choices[unit.name] = self._step(route_expr, names)
            self.failures.append(
                (
                    is_invalid_route(route, unit),
                    f"{unit.name} chose a child that it does not have",
                )
            )
        conditions = [
            routes_to_child(route, index) for index in range(len(unit.children))
        ]
        inputs = [self._step(when(condition, matrix)) for condition in conditions]
        outputs, output_names = zip(
            *[
                self.visit(child, child_input, names)
                for child, child_input in zip(unit.children, inputs)
            ]
        )
        combined = (
            [(route == ALL_CHILDREN, unit.combine(outputs))] if unit.combine else []
        )
        return self._step(
            first_match([*combined, *zip(conditions, outputs)])
        ), first_match(zip(conditions, output_names))

    def _step(self, expression: Column, names: Column | None = None) -> Column:
        """Store an expression in an intermediate column so that later steps can reuse it."""
        self.steps += 1
        df = self.rows if names is None else self.rows.withColumn("names", names)
        self.rows = df.withColumn(f"_step_{self.steps}", expression)
        return col(f"_step_{self.steps}")


def _non_null_map(values: Mapping[str, Column], value_type: str) -> Column:
    """Build a map column, omitting entries with null values."""
    pairs = [
        part
        for key, value in values.items()
        for part in (lit(key), value.cast(value_type))
    ]
    return map_filter(
        create_map(*pairs).cast(f"map<string, {value_type}>"),
        lambda _, value: value.isNotNull(),
    )


def _merge_tags(request_tags: Column, unit_tags: Mapping[str, list[Column]]) -> Column:
    request_tags = coalesce(request_tags, _non_null_map({}, "variant"))
    new_tags = {
        key: when(
            ~map_contains_key(request_tags, key),
            coalesce(*[value.cast("variant") for value in values]),
        )
        for key, values in unit_tags.items()
    }
    # Deduplicate the keys: a logged request may repeat a tag, but map keys must be unique.
    keys = array_distinct(map_keys(request_tags))
    return map_concat(
        map_from_arrays(keys, transform(keys, lambda key: request_tags[key])),
        _non_null_map(new_tags, "variant"),
    )
