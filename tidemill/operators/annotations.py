"""Dashboard annotations: events with a timestamp, text and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    split,
    struct,
    timestamp_millis,
    trim,
    unix_seconds,
    when,
)

from tidemill.functions.columns import all_of
from tidemill.functions.labels import render_template, tag
from tidemill.functions.times import TimeRange, epoch_millis, micros
from tidemill.operators.relational import earliest_rows, lookup_join, top_rows
from tidemill.operators.series.changes import asof_join
from tidemill.operators.series.points import BY_SERIES, SERIES

# Times further from the epoch than this many milliseconds do not fit in a timestamp.
_TIMESTAMP_LIMIT_MS = 9 * 10**15


def with_time_ms(annotations: DataFrame) -> DataFrame:
    """Add ``time_ms`` by normalizing ``epoch``, which sources write in seconds, milliseconds or nanoseconds."""
    return annotations.withColumn("time_ms", epoch_millis("epoch"))


def deduplicate_events(annotations: DataFrame) -> DataFrame:
    """Deduplicate by annotation ID, keeping the first row to arrive.

    A ``panel-alert`` row is used only if the ID has no other event type. Rows with a null ID are all kept.
    """
    keyed = annotations.withColumn(
        "_own_key", when(col("annotation_id").isNull(), col("feed_id"))
    )
    sort_key = struct(col("event_type").eqNullSafe("panel-alert"), "feed_id")
    return earliest_rows(keyed, ["annotation_id", "_own_key"], sort_key).drop(
        "_own_key"
    )


def build_regions(events: DataFrame, period: TimeRange) -> DataFrame:
    """Convert the events in ``period`` to ``start_ms`` and ``end_ms``. A region's first two events are its endpoints.

    An endpoint outside the period is clamped to 1 ms inside the boundary. Events without a region have a null end.
    """
    period_events = events.filter(period.contains_epoch("time_ms"))
    time = col("time_ms")
    in_region = coalesce("region_id", lit(0)) != 0
    point_events = period_events.filter(~in_region).select(
        "feed_id", time.alias("start_ms"), lit(None).cast("long").alias("end_ms")
    )

    endpoints = top_rows(
        period_events.filter(in_region), ["region_id"], [time, "feed_id"], 2
    )
    is_paired = count("*") == 2
    has_start = bool_or(col("annotation_id").eqNullSafe(col("region_id")))
    regions = endpoints.groupBy("region_id").agg(
        min_by("feed_id", "place").alias("feed_id"),
        when(is_paired | has_start, F.min(time))
        .otherwise(micros(period.start) // 1000 + 1)
        .alias("start_ms"),
        when(is_paired | ~has_start, F.max(time))
        .otherwise(micros(period.end) // 1000 - 1)
        .alias("end_ms"),
    )
    return point_events.unionByName(regions.drop("region_id"))


def has_tags(required_tags: Sequence[str]) -> Column:
    """Check whether an event has all ``required_tags``. ``key`` matches any value, ``key:value`` only that value."""

    def matches_tag(event_tag: Column, required_tag: str) -> Column:
        parts = enumerate(required_tag.split(":")[:2])
        return all_of(
            trim(get(split(event_tag, ":"), index)) == part.strip(" ")
            for index, part in parts
        )

    def has_tag(required_tag: str) -> Column:
        return exists("tags", lambda event_tag: matches_tag(event_tag, required_tag))

    return all_of(map(has_tag, required_tags))


def find_events(
    events: DataFrame,
    period: TimeRange,
    tags: Sequence[str] = (),
    from_alerts: bool | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return each organization's latest ``limit`` events in ``period`` that have all ``tags``.

    ``from_alerts`` selects alert-generated events (True), manual events (False) or both (None).
    """
    matched = events.filter(period.contains_epoch("time_ms") & has_tags(tags))
    if from_alerts is not None:
        matched = matched.filter((coalesce("alert_id", lit(0)) != 0) == from_alerts)
    return top_rows(matched, ["org_id"], [desc("time_ms"), desc("feed_id")], limit)


def values_at_events(
    events: DataFrame, series: DataFrame, points: DataFrame, tag_key: str
) -> DataFrame:
    """Look up the value of each matching series as of each event's time.

    A series matches if its ``tag_key`` tag appears in the event's tags as ``key:value``.
    """
    labels = series.select(
        SERIES, concat(lit(f"{tag_key}:"), tag(tag_key)).alias("label")
    ).dropna()
    event_tags = events.select(
        "feed_id", "time_ms", explode(array_distinct("tags")).alias("label")
    )
    ts = timestamp_millis(
        greatest(least("time_ms", lit(_TIMESTAMP_LIMIT_MS)), lit(-_TIMESTAMP_LIMIT_MS))
    )
    event_series = lookup_join(event_tags, labels, ["label"]).select(
        "feed_id", SERIES, "time_ms", ts.alias("ts")
    )
    return asof_join(event_series, points).drop("ts")


def series_to_events(
    points: DataFrame, series: DataFrame, title: str, text: str, tag_keys: Sequence[str]
) -> DataFrame:
    """Create an event for each point where a flag series is 1. ``title`` and ``text`` are templates over its tags."""
    event_fields = series.select(
        SERIES,
        render_template(title).alias("title"),
        render_template(text).alias("text"),
        array_compact(array(*map(tag, tag_keys))).alias("event_tags"),
    )
    flagged = points.filter(col("value") == 1).select(
        SERIES, "ts", (unix_seconds("ts") * 1000).alias("time_ms")
    )
    return lookup_join(flagged, event_fields, BY_SERIES)
