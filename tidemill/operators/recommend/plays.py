"""Play log cleaning and viewing metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    try_divide,
    unix_millis,
    when,
)

from tidemill.functions.columns import optimization_barrier, first_match
from tidemill.functions.times import TimeRange, calendar_field, parse_time, utc_date
from tidemill.operators.relational import lookup_join, top_rows, with_group_aggregates

IMPRESSION_MS = 60_000

# Server and device timestamp formats, as (validation regex, Spark datetime pattern).
SERVER_TIME_FORMAT = (
    r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M",
    "M/d/yyyy h:mm:ss a",
)
DEVICE_TIME_FORMAT = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "yyyy-MM-dd HH:mm:ss",
)


def clean_plays(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return completed, error-free plays of videos in the catalog, with one row per play and video type.

    ``play_ms`` is derived from the device timestamps, falls back to the reported duration, and is at least 1.
    ``events_df`` may be a streaming DataFrame.
    """
    completed_df = events_df.filter(
        (col("cmdid") == "13")
        & (col("playevent") == "end")
        & (col("errorcode") == "NULL")
        & (col("vid") != "0")
        & (col("realplaytime") != "0")
        & col("hid").isNotNull()
    )
    start_ms, end_ms = (
        unix_millis(parse_time(name, *DEVICE_TIME_FORMAT))
        for name in ("starttime", "endtime")
    )
    reported_ms = when(
        col("realplaytime").rlike(r"\A[0-9]{1,18}\z"), col("realplaytime").cast("long")
    )
    parsed_df = completed_df.select(
        "hid",
        "vid",
        optimization_barrier(parse_time("servertime", *SERVER_TIME_FORMAT)).alias("ts"),
        greatest(coalesce(end_ms - start_ms, reported_ms), lit(1)).alias("play_ms"),
    )
    video_types_df = catalog_df.select("vid", "videotype").dropna().distinct()
    return lookup_join(parsed_df.dropna(subset="ts"), video_types_df, ["vid"]).select(
        "hid",
        "vid",
        "videotype",
        "ts",
        utc_date("ts").alias("play_day"),
        calendar_field("ts", "hour").alias("hour"),
        "play_ms",
    )


def is_impression(threshold_ms: int = IMPRESSION_MS) -> Column:
    """Return whether the play duration exceeds the impression threshold."""
    return col("play_ms") > threshold_ms


def count_impressions(plays_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``plays`` and ``impressions`` per key, including keys with plays but no impressions."""
    return plays_df.groupBy(*keys).agg(
        count("*").alias("plays"), count_if(is_impression()).alias("impressions")
    )


def impression_labels(
    plays_df: DataFrame, periods: Mapping[str, TimeRange]
) -> DataFrame:
    """Label each viewer-video pair per time-based ``split``: 1 if it has an impression, 0 if it has only short plays."""
    split = first_match(
        (period.contains("ts"), name) for name, period in periods.items()
    )
    counts_df = count_impressions(
        plays_df.withColumn("split", split).dropna(subset="split"),
        ["split", "hid", "vid"],
    )
    return counts_df.drop("plays").withColumn(
        "label", (col("impressions") > 0).cast("int")
    )


def with_popularity(
    counts_df: DataFrame, within: Sequence[str] = ("videotype",)
) -> DataFrame:
    """Add ``popularity``, each video's share of impressions within its type, or null if the type has no impressions."""
    totals_df = with_group_aggregates(
        counts_df, within, F.sum("impressions").alias("type_impressions")
    )
    return totals_df.withColumn(
        "popularity", try_divide("impressions", "type_impressions")
    )


def video_popularity(plays_df: DataFrame) -> DataFrame:
    """Compute the popularity of each played video within its type."""
    return with_popularity(
        count_impressions(plays_df, ["videotype", "vid"]).drop("plays")
    )


def viewer_seeds(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` videos by impressions for each viewer, hour of day and video type."""
    keys = ["hid", "hour", "videotype"]
    return top_rows(
        count_impressions(plays_df, [*keys, "vid"]).drop("plays"),
        keys,
        [desc("impressions"), "vid"],
        n,
    )
