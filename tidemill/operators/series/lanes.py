"""Salted partitioning for joining points to time windows.

A lane is a partition key that sends several windows of one series to the same task, so the points are shuffled once
for all of them. Most series have one lane. A skewed series with many points and windows is salted across several, so
that each lane fits in a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, when, xxhash64

from tidemill.functions.columns import all_of, holds
from tidemill.operators.relational import lookup_join
from tidemill.operators.series.points import BY_SERIES, SERIES
from tidemill.session import with_setting
from tidemill.storage import materialize

LANE = "lane"


def assign_window_lanes(windows: DataFrame, lane_size: int) -> DataFrame:
    """Assign each window a ``LANE``. The number of ``lanes`` per series scales with its total window ``size``."""
    with_counts = windows.withColumn(
        "lanes", ceil(F.sum("size").over(Window.partitionBy(SERIES)) / lane_size)
    )
    return with_counts.withColumn(
        LANE, _lane_hash(pmod(xxhash64(*windows.columns), col("lanes")))
    )


def replicate_points_to_lanes(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Replicate each point across its series' lanes. For ``dense`` windows, flag the point as dense instead."""
    dense = col("dense")
    skewed = windows.filter(dense | (col("lanes") > 1)).select(
        SERIES, dense, when(~dense, col(LANE)).alias(LANE)
    )
    # Only dense or multi-lane series need a lookup. Materialize them so Spark plans the join from their actual size.
    joined = lookup_join(points, materialize(skewed.distinct()), BY_SERIES, "left")
    return joined.withColumns(
        {"dense": holds(dense), LANE: coalesce(LANE, _lane_hash(lit(0)))}
    )


def lookup_in_lane(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join a lookup table to rows already partitioned by ``LANE``, as a variant of ``lookup_join``.

    Under ``preserve_lane_partitioning``, only ``lookup_df`` is shuffled. Each task has few windows regardless of the
    total, so a shuffle hash join can build its hash table from them and avoid sorting ``df``.
    """
    aliases = {key: f"_lookup_{key}" for key in (LANE, *join_keys)}
    same_lane = col(LANE) == col(aliases[LANE])
    condition = same_lane & all_of(
        col(key).eqNullSafe(col(aliases[key])) for key in join_keys
    )
    # Rename the keys on the df side: Spark would redo a shuffle directly before a join if it has few partitions.
    return (
        df.withColumnsRenamed(aliases)
        .join(lookup_df.hint("shuffle_hash"), condition)
        .drop(*aliases.values())
    )


def preserve_lane_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets joins reuse lane partitioning instead of shuffling on all join keys."""
    return with_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def _lane_hash(salt: Column) -> Column:
    return F.hash(SERIES, salt.cast("long"))
