"""List folders as DataFrames, identify files ready to load, and copy missing files to a destination."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemill.functions.columns import any_of, first_match
from tidemill.operators.relational import spread
from tidemill.storage import iter_folder_entries, materialize, create_scratch_folder

IN_FLIGHT_SUFFIXES = ("._COPYING_",)


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder to a PyArrow filesystem and path that can be used in Python workers."""
    uri = (
        folder.replace("s3a://", "s3://", 1)
        if ":/" in folder
        else f"file:{os.path.abspath(folder)}"
    )
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def list_files(spark: SparkSession, folder: str, page_size: int = 50_000) -> DataFrame:
    """Return a snapshot of the ``file_name`` and ``size`` of a folder's non-hidden files.

    Unlike Spark's listing, this includes in-flight files. The listing is written one page at a time, so it never has
    to fit in memory and each page can be read by a separate task.
    """
    listing_path = create_scratch_folder(spark, "listing")
    schema = "file_name string, size long"
    visible_files = (
        entry
        for entry in iter_folder_entries(spark, folder)
        if not entry[0].startswith((".", "_"))
    )
    while page := list(islice(visible_files, page_size)):
        names, sizes = zip(*page)
        spark.createDataFrame(pa.table({"file_name": names, "size": sizes})).coalesce(
            1
        ).write.parquet(listing_path, "append")
    return spark.read.schema(schema).parquet(listing_path)


def plan_sync(
    source_df: DataFrame,
    destination_df: DataFrame,
    min_bytes: int = 0,
    pattern: str = "",
    in_flight_suffixes: Sequence[str] = IN_FLIGHT_SUFFIXES,
) -> DataFrame:
    """Assign each source file an ``action``: the first matching skip reason, or ``copied`` if none applies."""
    file_name = col("file_name")
    skip_rules = [
        (~file_name.rlike(pattern), "ignored"),
        (
            any_of(file_name.endswith(suffix) for suffix in in_flight_suffixes),
            "in_flight",
        ),
        (col("size") < min_bytes, "too_small"),
        (col("present").isNotNull(), "present"),
    ]
    joined_df = source_df.join(
        destination_df.select(file_name, lit(True).alias("present")),
        "file_name",
        "left",
    )
    return joined_df.select(
        file_name, "size", first_match(skip_rules, "copied").alias("action")
    )


def sync_folder(
    spark: SparkSession,
    source: str,
    destination: str,
    min_bytes: int = 0,
    pattern: str = "",
) -> DataFrame:
    """Copy completed files that are missing from the destination and return the action taken for each file.

    Executors copy each file to a temporary name and rename it on completion, so task retries and reruns are idempotent.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_path), (dest_fs, dest_path) = resolve_filesystem(
            source
        ), resolve_filesystem(destination)
        dest_fs.create_dir(dest_path)
        for batch in batches:
            for file_name in batch["file_name"].to_pylist():
                temp_path = f"{dest_path}/.{uuid.uuid4().hex}.partial"
                fs.copy_files(
                    f"{source_path}/{file_name}", temp_path, source_fs, dest_fs
                )
                dest_fs.move(temp_path, f"{dest_path}/{file_name}")
            yield batch

    plan_df = materialize(
        plan_sync(
            list_files(spark, source),
            list_files(spark, destination),
            min_bytes,
            pattern,
        )
    )
    missing_df = spread(plan_df.filter(col("action") == "copied"))
    missing_df.mapInArrow(copy_partition, plan_df.schema).write.format("noop").mode(
        "append"
    ).save()
    return plan_df
