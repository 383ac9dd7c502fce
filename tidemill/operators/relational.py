"""Skew-resistant joins, deduplication, top-N selection and range expansion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tidemill.functions.columns import ColumnOrName, all_of, column, quoted
from tidemill.storage import stored_bytes

GRID_CHUNK = 4096
MAX_BROADCAST_BYTES = 8 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table using null-safe equality, so null keys match as they do in ``groupBy``.

    Spark selects the join strategy from runtime statistics. Downstream operators cannot reuse the partitioning of a
    null-safe join, so adaptive query execution is free to split a skewed key across tasks. If ``keys`` is empty,
    ``lookup_df`` must have at most one row, whose columns are added to every row of ``df``.
    """
    if not keys:
        return (
            df.withColumn("_facts", lookup_df.select(struct("*")).scalar())
            .select("*", "_facts.*")
            .drop("_facts")
        )
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def as_lookup_table(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a join hint to a stored table with many rows per key: broadcast if its files are small, else sort-merge.

    Without a hint, Spark might broadcast the other side, leaving all the work to the few tasks that hold a skewed key.
    """
    return (
        broadcast(df) if stored_bytes(df) <= max_broadcast_bytes else df.hint("merge")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not require an entire group in one task."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def latest_rows(df: DataFrame, keys: Sequence[str], version: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Uses partial aggregation before the shuffle."""
    return _one_row_per_key(df, keys, max_by, version)


def earliest_rows(
    df: DataFrame, keys: Sequence[str], version: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``version``. Uses partial aggregation before the shuffle."""
    return _one_row_per_key(df, keys, min_by, version)


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, version: ColumnOrName
) -> DataFrame:
    non_key_struct = struct(*[quoted(name) for name in df.columns if name not in keys])
    deduped_df = df.groupBy(*keys).agg(agg_func(non_key_struct, version).alias("_row"))
    return deduped_df.select(
        *[
            name if name in keys else col("_row")[name].alias(name)
            for name in df.columns
        ]
    )


def top_rows(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark limits each input partition to ``n`` rows per group before the shuffle, which mitigates skew. This
    optimization is disabled when ``n`` exceeds ``windowGroupLimitThreshold``, so in that case the limit is first
    applied to salted subgroups.
    """
    if not keys:
        top_df = df.orderBy(*order_by).limit(n)
        return top_df.withColumn(
            rank_col, F.row_number().over(Window.orderBy(*order_by))
        )

    def limit_per_group(input_df: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*map(column, keys), *salt).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_salt", spark_partition_id()), col("_salt")
        ).drop("_salt")
    return limit_per_group(df)


def get_sorted_page(
    df: DataFrame, order_by: Sequence[ColumnOrName], page: int, page_size: int = 100
) -> DataFrame:
    """Sort the rows and return the requested page. Page numbers start at 1."""
    return df.orderBy(*order_by).offset((page - 1) * page_size).limit(page_size)


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column, step: Column | int
) -> DataFrame:
    """Explode each row over the integers from ``start`` to ``end`` inclusive, in increments of ``step``.

    Rows with an empty range are dropped. The sequence is generated in chunks to avoid building one large array.
    """
    step = lit(step).cast("long")
    stride = least(step, end - start + 1) * GRID_CHUNK
    chunks_df = df.withColumn(
        "_chunk", explode(when(start <= end, sequence(start, end, stride)))
    )
    chunk_values = sequence("_chunk", least(col("_chunk") + stride - 1, end), step)
    return chunks_df.withColumn(output_col, explode(chunk_values)).drop("_chunk")


def estimate_task_count(
    df: DataFrame, total_load: int | None, load_per_task: int
) -> int:
    """Estimate the number of tasks needed for about ``load_per_task`` each, with a minimum of one task per core.

    Spark sizes tasks by compressed input bytes, which underestimates the work when a step multiplies the row count.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-(total_load or 0) // load_per_task),
    )


def spread(df: DataFrame, *keys: str, by_range: bool = False) -> DataFrame:
    """Repartition stored data across all cores before an expensive or row-expanding step.

    This is a no-op if the input is streaming or already has enough partitions. Rows with equal ``keys`` are co-located;
    ``by_range`` uses range partitioning to co-locate adjacent keys as well.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return (
        df.repartitionByRange(parallelism, *keys)
        if by_range
        else df.repartition(parallelism, *keys)
    )
