"""Series catalog metadata queries: tag values, tag usage and distinguishing tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    length,
    regexp_extract,
    struct,
    when,
)

from tidemill.functions.columns import resolve_option
from tidemill.functions.labels import ascii_lower, tag_entries
from tidemill.operators.ordered import numbered
from tidemill.operators.relational import lookup_join


def explode_tags(series_df: DataFrame) -> DataFrame:
    """Explode tags into rows of ``name``, ``tag_key`` and ``tag_value``, dropping tags with null values."""
    tags_df = series_df.select("name", explode("tags").alias("tag_key", "tag_value"))
    return tags_df.filter(col("tag_value").isNotNull())


def tag_usage(tags_df: DataFrame) -> DataFrame:
    """Count the series and distinct series names for each tag key-value pair."""
    return tags_df.groupBy("tag_key", "tag_value").agg(
        count("*").alias("series_count"), count_distinct("name").alias("name_count")
    )


def variable_values(
    df: DataFrame, text: str, pattern: str | None = None, group: int = 1
) -> DataFrame:
    """Return the distinct non-null values of column ``text`` as ``value``, for use in a dashboard variable.

    If ``pattern`` is given, keep only matching values and extract capture group ``group``.
    """
    value = col(text)
    if pattern is not None:
        value = when(value.rlike(pattern), regexp_extract(value, pattern, group))
    return df.select(value.alias("value")).dropna().distinct()


def _numeric_sort_keys(text: Column) -> list[Column]:
    # Sort by digit count, then by digits, to support arbitrarily large numbers. Strings without a number sort first.
    digits = regexp_extract(text, "0*([0-9]+)", 1)
    return [length(digits), digits]


TEXT_ORDERS = {
    "text": lambda text: [],
    "caseless": lambda text: [ascii_lower(text)],
    "number": _numeric_sort_keys,
}


def with_text_rank(
    df: DataFrame, text: str, sort_order: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group, sorting ``text`` by one of ``TEXT_ORDERS`` and breaking ties by code point."""
    return numbered(
        df,
        by,
        [*resolve_option(TEXT_ORDERS, sort_order, "order")(col(text)), text],
        output_col,
    )


def with_distinguishing_tags(series_df: DataFrame) -> DataFrame:
    """Add ``own_tags``: the sorted tag entries that are not shared by all series of the same name."""
    totals_df = series_df.groupBy("name").agg(count("*").alias("series_count"))
    usage_df = (
        explode_tags(series_df)
        .groupBy("name", "tag_key", "tag_value")
        .agg(count("*").alias("series_count"))
    )
    entry = struct(col("tag_key").alias("key"), col("tag_value").alias("value"))
    # Shared tags appear on every series with the name, so the collected list is bounded by one series' tag count.
    shared_df = (
        lookup_join(usage_df, totals_df, ["name", "series_count"])
        .groupBy("name")
        .agg(collect_list(entry).alias("_shared"))
    )
    non_null_tags = F.filter(tag_entries(), lambda tag: tag["value"].isNotNull())
    own_tags = coalesce(array_except(non_null_tags, "_shared"), non_null_tags)
    return (
        lookup_join(series_df, shared_df, ["name"], "left")
        .withColumn("own_tags", own_tags)
        .drop("_shared")
    )
