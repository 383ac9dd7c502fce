"""Search-style aggregations over document tables, and flattening of nested documents."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    percentile_approx,
    stddev_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemill.functions.columns import (
    ColumnOrName,
    column,
    matching_labels,
    alias_columns,
    quoted,
)
from tidemill.functions.deep_json import leaves_of
from tidemill.functions.geo import geohash
from tidemill.functions.times import TimeRange
from tidemill.operators.relational import lookup_join, top_rows
from tidemill.operators.series.buckets import aggregate_by_time_bucket
from tidemill.operators.series.gaps import fill_gaps
from tidemill.operators.statistics import zero_if_constant

# An HLL sketch with 2**13 registers counts small sets exactly and large ones with a standard error of about 1%.
SKETCH_BITS = 13
MAX_TERMS = 500


@dataclass(frozen=True)
class TermsAggregation:
    """One level of a terms aggregation: the top ``size`` values of a column by document count or ``order_by``.

    A size of 0 means ``MAX_TERMS``. If ``missing`` is set, nulls are counted as that term.
    """

    field: str
    size: int = 0
    order_by: Column | None = None
    ascending: bool = False
    min_count: int = 1
    missing: Any = None

    def filled(self, documents: DataFrame) -> DataFrame:
        """Fill nulls in ``field`` with ``missing``, if it is set."""
        return (
            documents
            if self.missing is None
            else documents.fillna({self.field: self.missing})
        )


def top_terms(
    documents: DataFrame, terms: TermsAggregation, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top terms per parent bucket, with ``doc_count``, the sort metric (``figure``) and rank (``place``).

    Ties are broken by term in ascending order.
    """
    sort_metric = count("*") if terms.order_by is None else terms.order_by
    buckets = terms.filled(documents).groupBy(*within, terms.field)
    counts = buckets.agg(count("*").alias("doc_count"), sort_metric.alias("figure"))
    order = [
        asc_nulls_last("figure") if terms.ascending else desc("figure"),
        terms.field,
    ]
    return top_rows(
        counts.filter(col("doc_count") >= terms.min_count),
        within,
        order,
        terms.size or MAX_TERMS,
    )


def filter_to_top_terms(
    documents: DataFrame, levels: Sequence[TermsAggregation]
) -> DataFrame:
    """Keep the documents that fall in a top bucket at every level of a nested terms aggregation."""
    group_keys: list[str] = []
    for level in levels:
        top_buckets = top_terms(documents, level, group_keys)
        group_keys = [*group_keys, level.field]
        documents = lookup_join(
            level.filled(documents),
            top_buckets.select(*group_keys),
            group_keys,
            "left_semi",
        )
    return documents


def date_histogram(
    documents: DataFrame,
    period: TimeRange | None,
    step: timedelta,
    metrics: Mapping[str, Column],
    by: Sequence[str] = (),
    trim: int = 0,
    min_count: int = 0,
) -> DataFrame:
    """Compute ``doc_count`` and metrics for each time bucket with at least ``min_count`` documents.

    Covers all time if ``period`` is None, and includes empty buckets by default. ``trim`` drops that many potentially
    incomplete buckets from each end, unless none would remain.
    """
    filtered = documents.filter(
        col("ts").isNotNull() if period is None else period.contains("ts")
    )
    buckets = aggregate_by_time_bucket(
        filtered, step, {"doc_count": "count", **metrics}, by
    )
    if min_count:
        histogram = buckets.filter(col("doc_count") >= min_count)
    else:
        histogram = (
            fill_gaps(buckets, step, by, period).fillna(0, "doc_count").drop("filled")
        )
    if not trim:
        return histogram
    window = Window.partitionBy(*by)
    row_number = F.row_number().over(window.orderBy("bucket"))
    num_buckets = count("*").over(window)
    should_keep = (num_buckets <= 2 * trim) | row_number.between(
        trim + 1, num_buckets - trim
    )
    return histogram.withColumn("_kept", should_keep).filter("_kept").drop("_kept")


def filter_buckets(
    documents: DataFrame,
    filters: Mapping[str, Column],
    metrics: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``doc_count`` and metrics per named filter. A document is counted in every filter it matches."""
    matched = documents.withColumn("filter_name", explode(matching_labels(filters)))
    return matched.groupBy("filter_name", *by).agg(
        count("*").alias("doc_count"), *alias_columns(metrics)
    )


def geohash_grid(
    documents: DataFrame,
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    precision: int,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Compute ``doc_count`` and metrics per geohash ``cell``. Documents without valid coordinates are excluded."""
    cells = documents.groupBy(geohash(latitude, longitude, precision).alias("cell"))
    return cells.agg(count("*").alias("doc_count"), *alias_columns(metrics)).dropna(
        subset="cell"
    )


def extended_statistics(value: Column, sigma: float = 2.0) -> dict[str, Column]:
    """Return summary statistics for ``value``, with bounds ``sigma`` standard deviations around the mean."""
    mean = avg(value)
    stddev = zero_if_constant(value, stddev_pop(value))
    return {
        "value_count": count(value),
        "total": F.sum(value),
        "minimum": F.min(value),
        "maximum": F.max(value),
        "mean": mean,
        "deviation": stddev,
        "lower_bound": mean - sigma * stddev,
        "upper_bound": mean + sigma * stddev,
    }


def approximate_percentiles(
    value: ColumnOrName, percents: Sequence[int], rank_error: float = 0.001
) -> dict[str, Column]:
    """Return percentile metrics ``pN`` from one mergeable sketch with a relative rank error of at most ``rank_error``."""
    sketch = percentile_approx(
        value, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return {f"p{percent}": sketch[index] for index, percent in enumerate(percents)}


def approximate_distinct(value: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values with a HyperLogLog sketch."""
    # Hash the values first, because the sketch ignores empty strings.
    hashed = when(column(value).isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))


def flatten_structs(documents: DataFrame) -> DataFrame:
    """Recursively flatten struct columns into columns with dotted names. Arrays and maps are left unchanged."""

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            field_path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, field_path)
            else:
                yield col(".".join(map(quoted, field_path))).alias(".".join(field_path))

    return documents.select(*iter_leaf_columns(documents.schema, ()))


_LEAVES_TYPE = pa.list_(
    pa.struct(
        [
            ("path", pa.string()),
            ("kind", pa.string()),
            ("text_value", pa.string()),
            ("number_value", pa.float64()),
        ]
    )
)


def flatten_json(documents: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Flatten JSON objects of unknown schema into one row per leaf, with its dotted ``path``, ``kind`` and value.

    An array is a leaf whose ``number_value`` is its length. For duplicate paths, the last value is kept. Documents are
    traversed in Python because Spark's JSON functions neither recurse to arbitrary depth nor preserve key order.
    """

    @arrow_udf(
        "array<struct<path: string, kind: string, text_value: string, number_value: double>>"
    )
    def extract_leaves_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_leaves(document) for document in texts.to_pylist()], _LEAVES_TYPE
        )

    return documents.select(*keys, inline(extract_leaves_udf(json_col)))


def _extract_leaves(text: str | None) -> list[tuple]:
    return [
        (_sanitize_surrogates(path), *_classify_json_value(value))
        for path, value in leaves_of(text).items()
    ]


def _classify_json_value(value: Any) -> tuple[str, str | None, float | None]:
    match value:
        case str():
            return "string", _sanitize_surrogates(value), None
        case bool():
            return "boolean", json.dumps(value), None
        case float():
            return "number", None, value
        case list():
            return "array", None, len(value)
    return "null" if value is None else "object", None, None


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
