"""Corpus table access and Spark utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

T = TypeVar("T")


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns cannot collide with intermediate ones."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(coalesce("text", lit(""))).alias("version"),
    )


def digest(text: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the text. A 64-bit hash would collide in a large corpus."""
    return struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


def compute_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def group_by_hash_shard(documents: DataFrame, num_shards: int) -> GroupedData:
    """Hash ids and texts into balanced shards, independent of input partitioning. Duplicate texts are spread out."""
    return (
        select_id_and_text(documents)
        .withColumn("shard", pmod(xxhash64("doc_id", "text"), num_shards))
        .groupBy("shard")
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it, even inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so their size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
