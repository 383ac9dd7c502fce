"""Conversions to and from the point schema used by the series operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    max_by,
    struct,
    timestamp_millis,
)
from pyspark.sql.types import NumericType, StringType

from tidemill.functions.columns import resolve_option, quoted
from tidemill.functions.labels import tag
from tidemill.functions.numbers import finite_or_null
from tidemill.functions.times import epoch_millis
from tidemill.operators.relational import lookup_join, spread
from tidemill.storage import materialize

SERIES = "series_id"
BY_SERIES = (SERIES,)


def deduplicate_readings(
    readings: DataFrame,
    series: DataFrame | None = None,
    keep_nulls: bool = False,
    along: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate raw readings into one point per series and timestamp, keeping the highest ``point_id``.

    NaN and infinite values become null, and null points are dropped unless ``keep_nulls`` is set. If given, ``series``
    filters the readings before the shuffle, and its other columns are joined on afterwards. ``along`` lists extra
    columns to keep, which must be determined by series and timestamp. Readings partitioned by them are not shuffled.
    """
    if series is not None:
        readings = filter_by_series(readings, series)
    points = readings.groupBy(SERIES, "ts", *along).agg(
        finite_or_null(max_by("value", "point_id")).alias("value")
    )
    if not keep_nulls:
        points = with_null_mode(points, "skip")
    return (
        points
        if series is None or series.columns == [SERIES]
        else lookup_join(points, series, BY_SERIES)
    )


def materialize_by_series(points: DataFrame) -> DataFrame:
    """Materialize points, evenly range-partitioned by series and time, for steps that reuse or explode them.

    Adjacent points end up in the same task, so partial aggregation reduces the data before a shuffle.
    """
    return spread(
        materialize(points.orderBy(SERIES, "ts")), SERIES, "ts", by_range=True
    )


def filter_by_series(points: DataFrame, series: DataFrame) -> DataFrame:
    """Return the points that belong to the given series."""
    return lookup_join(points, series.select(SERIES), BY_SERIES, "left_semi")


def with_null_mode(points: DataFrame, mode: str) -> DataFrame:
    """Leave null points unchanged (``keep``), drop them (``skip``) or fill them with 0 (``zero``)."""
    handlers = {
        "keep": lambda: points,
        "skip": lambda: points.filter(col("value").isNotNull()),
        "zero": lambda: points.fillna(0.0, "value"),
    }
    return resolve_option(handlers, mode, "null mode")()


def deduplicate_by_key_and_time(
    points: DataFrame, keys: Sequence[str], output_col: str = "value"
) -> DataFrame:
    """Return one value per key and timestamp, resolving duplicates in favour of the newest series (highest id)."""
    return points.groupBy(*keys, "ts").agg(max_by("value", SERIES).alias(output_col))


def table_to_series(df: DataFrame) -> DataFrame:
    """Unpivot a query result into ``series``, ``ts`` and ``value`` rows, inferring column roles from the schema.

    ``time`` is a timestamp or a numeric epoch. The series name comes from ``metric``, falling back to the first string
    column. All other numeric columns are value columns. If there are several, each column's name is appended to the
    series name. If no column provides a series name, the value column's name is used alone.
    """
    types = {field.name: field.dataType for field in df.schema}
    if "time" not in types:
        raise ValueError("the result has no column named time")
    string_cols = [
        name
        for name, dtype in types.items()
        if isinstance(dtype, StringType) and name != "time"
    ]
    metric = "metric" if "metric" in types else next(iter(string_cols), None)
    value_cols = [
        name
        for name, dtype in types.items()
        if isinstance(dtype, NumericType) and name not in ("time", metric)
    ]
    if not value_cols:
        raise ValueError("the result has no numeric column to take values from")

    def build_point(name: str):
        label = [col(quoted(metric)).cast("string")] if metric else []
        suffix = [lit(name)] if len(value_cols) > 1 or not metric else []
        return struct(
            concat_ws(" ", *label, *suffix).alias("series"),
            col(quoted(name)).cast("double").alias("value"),
        )

    is_epoch = isinstance(types["time"], NumericType)
    ts = (
        timestamp_millis(epoch_millis("time"))
        if is_epoch
        else col("time").cast("timestamp")
    )
    return df.select(
        ts.alias("ts"), inline(array(*map(build_point, value_cols)))
    ).select("series", "ts", "value")


def series_to_table(
    points: DataFrame, series: DataFrame, tag_keys: Sequence[str] = ()
) -> DataFrame:
    """Flatten points into a table of time, metric, one column per sorted tag key (empty if missing) and value."""
    keys = sorted(tag_keys)
    labels = series.select(
        SERIES, col("name").alias("metric"), *[tag(key, "").alias(key) for key in keys]
    )
    return lookup_join(points, labels, BY_SERIES).select(
        SERIES, "ts", "metric", *map(quoted, keys), "value"
    )
