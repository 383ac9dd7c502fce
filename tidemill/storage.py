"""Shared storage utilities for lineage truncation, scratch folders and small control files."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Use a quarter of the default row group size, since each write task buffers a full row group on top of its sort or
# aggregation memory. Check the size from the first row, since individual rows can be large.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "scratch folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the storage root shared by all executors, as configured by ``spark.checkpoint.dir``.

    The checkpoint directory is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemill-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared root. It is deleted when the application or ``scratch_scope`` exits."""
    folder = f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_scratch_folders.get()) is not None:
        created_folders.append((filesystem, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in long-running jobs."""
    created_folders: list = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for filesystem, hadoop_path in created_folders:
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed once and survives executor loss.

    Parquet allows column pruning and gives the optimizer the actual table size for join planning. Upstream shuffle
    files are cleaned up immediately instead of waiting for garbage collection.
    """
    return _store(frame, create_scratch_folder(frame.sparkSession, "stage"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch folders."""
    folder = create_scratch_folder(spark, "stage")
    with scratch_scope():
        return _store(build(), folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _store(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    table_path = f"{folder}/rows"
    with releasing_shuffles(spark):
        frame.write.options(**_ROW_GROUP_OPTIONS).parquet(table_path)
    return spark.read.schema(frame.schema).parquet(table_path)


def stored_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``materialize``."""
    return int(
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Populate ``folder`` using ``write``, unless it already contains a completed write.

    Output goes to a new hidden staging folder that is renamed on success. An interrupted write therefore leaves no
    partial output at the target path, and nothing needs to be overwritten.
    """
    if is_complete(spark, folder):
        return
    filesystem, target_path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(target_path):
        raise FileExistsError(f"{folder} holds something other than a finished write")
    staging_path = (
        f"{target_path.getParent().toString() or '.'}/_attempts/{uuid.uuid4().hex}"
    )
    write(staging_path)
    if not filesystem.rename(_resolve_hadoop_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not rename {staging_path} to {folder}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob. Intended for control files, not for listing data files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def iter_folder_entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the name and size of each file in a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(hadoop_path):
        entries = filesystem.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName(), entry.getLen()


@contextmanager
def marked_unfinished(spark: SparkSession, marker: str) -> Iterator[None]:
    """Create an in-progress marker file and delete it only if the block succeeds."""
    write_text(spark, marker, "")
    yield
    filesystem, hadoop_path = _resolve_hadoop_path(spark, marker)
    filesystem.delete(hadoop_path, False)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file. New files appear atomically, since they may serve as completion markers."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    write_path = (
        hadoop_path
        if filesystem.exists(hadoop_path)
        else hadoop_path.suffix(f".{uuid.uuid4().hex}")
    )
    stream = filesystem.create(write_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if write_path is not hadoop_path and not filesystem.rename(write_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON control file."""
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON control file."""
    return json.loads(read_text(spark, path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, supporting every URI scheme Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
