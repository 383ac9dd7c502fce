"""Exact top-k BM25 search over a sharded inverted index.

Documents are hash-partitioned into shards and queries into batches, each stored as a file in the shared folder. Spark
joins every batch with every group of shards, shuffling only file paths, and each task searches its shards sequentially
using ``block_max``. All scores use corpus-wide statistics, so merging the per-task top k gives the exact global top k.
Each task attempt writes to unique file names, and only the paths that Spark commits are ever read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
)

from tidemill.llm.block_max import BlockMaxIndex, TopK, in_blocks
from tidemill.llm.bm25 import BM25, InvertedIndex, invert
from tidemill.llm.corpus import group_by_hash_shard, compute_num_partitions
from tidemill.operators.relational import top_rows
from tidemill.sources.folders import resolve_filesystem
from tidemill.storage import materialize, qualify_path, create_scratch_folder

_SHARDS_PER_TASK = 16
_SHARD_ROWS, _BATCH_ROWS = 65_536, 4096
_RESULT_SCHEMA = "batch long, query long, query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """A corpus index: a manifest of at most ``n_shards`` shard files and the corpus-wide ``bm25`` scorer."""

    shards: DataFrame
    n_shards: int
    bm25: BM25


def build_index(
    documents: DataFrame,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = 16 * 2**20,
) -> SearchIndex:
    """Index every row, including duplicates. Null and empty texts count as documents but match nothing."""
    shards, n_shards = _write_index_files(
        documents, shard_bytes, _SHARD_ROWS, in_blocks
    )
    totals = shards.agg(F.sum("n_rows"), F.sum("n_words")).first()
    return SearchIndex(shards, n_shards, BM25(totals[0] or 0, totals[1] or 0, k1, b))


def search(
    index: SearchIndex, queries: DataFrame, k: int = 10, batch_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return the top ``k`` documents for each (query_id, text) row of ``queries`` as (query_id, rank, doc_id, score).

    A query is treated as a set of terms. Only documents containing at least one of them match, so a query may return
    fewer than ``k`` rows or none. Scores are rounded to six decimals, and ties are broken by doc_id, nulls last.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_texts = queries.select(col("query_id").alias("doc_id"), "text")
    batches, n_batches = _write_index_files(
        query_texts, batch_bytes, _BATCH_ROWS, _identity_layout
    )
    cores_per_batch = compute_num_partitions(
        queries.sparkSession.sparkContext.defaultParallelism, n_batches
    )
    n_groups = min(
        index.n_shards,
        max(cores_per_batch, compute_num_partitions(index.n_shards, _SHARDS_PER_TASK)),
    )

    shards = index.shards.groupBy((col("number") % n_groups).alias("lane")).agg(
        collect_list("path").alias("shards")
    )
    group_ids = explode(sequence(lit(0), lit(n_groups - 1)))
    batches = _with_frequencies(batches, n_batches, index).withColumn("lane", group_ids)
    partition_id = (col("number") * n_groups + col("lane")).cast("int")
    tasks = batches.join(shards, "lane").repartitionById(
        _compute_num_tasks(queries, n_batches * n_groups), partition_id
    )
    candidates = tasks.mapInArrow(
        partial(_search_shards, bm25=index.bm25, k=k), _RESULT_SCHEMA
    )
    ranked = top_rows(
        candidates,
        ["batch", "query"],
        [desc("score"), asc_nulls_last("doc_id")],
        k,
        "rank",
    )
    return ranked.select("query_id", "rank", "doc_id", "score")


def _search_shards(
    meetings: Iterator[pa.RecordBatch], bm25: BM25, k: int
) -> Iterator[pa.RecordBatch]:
    for task in (task for rows in meetings for task in rows.to_pylist()):
        query_index, query_ids = _read_index(InvertedIndex, task["path"])
        top_k = TopK(
            query_index, bm25.idf(_read(task["frequencies"])["frequencies"]), bm25, k
        )
        for path in task["shards"]:
            top_k.search(*_read_index(BlockMaxIndex, path))
        hits = top_k.hits()
        hits = hits.add_column(1, "query_id", query_ids.take(hits["query"]))
        yield from hits.add_column(
            0, "batch", pa.array(np.full(len(hits), task["number"]))
        ).to_batches()


def _write_index_files(
    texts: DataFrame, max_bytes: int, max_rows: int, layout_fn: Callable
) -> tuple[DataFrame, int]:
    """Write one index file per shard, laid out by ``layout_fn``. Return the file manifest and the shard count."""
    folder = _new_index_dir(texts)

    def write_shard(rows: pa.Table) -> pa.Table:
        index, order = layout_fn(invert(rows["text"]))
        ids = rows["doc_id"].take(order)
        path = _write(
            folder,
            ids=ids.fill_null(0).to_numpy(),
            unnamed=ids.is_null().to_numpy(),
            **index._asdict(),
        )
        stats = {"n_rows": [len(ids)], "n_words": [index.lengths.sum()]}
        return pa.table({"number": rows["shard"][:1], "path": [path], **stats})

    total_bytes, n_rows = texts.agg(F.sum(octet_length("text")), count("*")).first()
    n_shards = max(
        compute_num_partitions(total_bytes, max_bytes),
        compute_num_partitions(n_rows, max_rows),
    )
    files = group_by_hash_shard(texts, n_shards).applyInArrow(
        write_shard, "number long, path string, n_rows long, n_words long"
    )
    return materialize(files), n_shards


def _with_frequencies(
    batches: DataFrame, n_batches: int, index: SearchIndex
) -> DataFrame:
    """Attach a file of corpus-wide ``frequencies``, in term order, to each batch. Batches without terms are dropped."""
    folder = _new_index_dir(batches)

    def write_frequencies(terms: pa.Table) -> pa.Table:
        path = _write(
            folder,
            frequencies=terms.sort_by("terms")["frequency"].fill_null(0).to_numpy(),
        )
        return pa.table({"number": terms["number"][:1], "frequencies": [path]})

    shard_terms = _explode_file_arrays(
        index.shards, index.n_shards, "terms", "frequencies"
    )
    frequencies = shard_terms.groupBy("terms").agg(
        F.sum("frequencies").alias("frequency")
    )
    # Force a sort-merge join: Spark would estimate the size from the small file manifest and broadcast the vocabulary.
    query_terms = _explode_file_arrays(batches, n_batches, "terms").join(
        frequencies.hint("merge"), "terms", "left"
    )
    files = query_terms.groupBy("number").applyInArrow(
        write_frequencies, "number long, frequencies string"
    )
    return batches.join(materialize(files), "number")


def _identity_layout(index: InvertedIndex) -> tuple[InvertedIndex, np.ndarray]:
    return index, np.arange(len(index.lengths))


def _explode_file_arrays(files: DataFrame, n_files: int, *names: str) -> DataFrame:
    """Read the named arrays from each file and return one row per element, tagged with the file number."""

    def read_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            archive = _read(file["path"])
            arrays = [archive[name].astype(np.int64) for name in names]
            yield pa.record_batch(
                [np.full(len(arrays[0]), file["number"]), *arrays], ["number", *names]
            )

    repartitioned = files.repartitionById(
        _compute_num_tasks(files, n_files), col("number").cast("int")
    )
    return repartitioned.mapInArrow(
        read_arrays, ", ".join(f"{name} long" for name in ("number", *names))
    )


def _compute_num_tasks(df: DataFrame, n_work_items: int) -> int:
    """Return an explicit task count, since Spark cannot infer the cost of work items from their small rows."""
    return min(n_work_items, 8 * df.sparkSession.sparkContext.defaultParallelism)


def _new_index_dir(df: DataFrame) -> str:
    return qualify_path(
        df.sparkSession, create_scratch_folder(df.sparkSession, "index")
    )


def _write(folder: str, **arrays: np.ndarray) -> str:
    """Write integer arrays to a new file and return its path, downcasting non-negative arrays to the smallest dtype."""
    buffer = io.BytesIO()
    name = f"{uuid.uuid4().hex}.npz"
    unsigned_keys = [key for key, values in arrays.items() if (values >= 0).all()]
    min_dtypes = {
        key: np.min_scalar_type(arrays[key].max(initial=0)) for key in unsigned_keys
    }
    np.savez(
        buffer,
        **{
            key: values.astype(min_dtypes.get(key, values.dtype))
            for key, values in arrays.items()
        },
    )
    filesystem, root = resolve_filesystem(folder)
    with filesystem.open_output_stream(f"{root}/{name}") as file:
        file.write(buffer.getbuffer())
    return f"{folder}/{name}"


def _read(path: str) -> Mapping[str, np.ndarray]:
    filesystem, location = resolve_filesystem(path)
    with filesystem.open_input_file(location) as file:
        return np.load(io.BytesIO(file.read()))


def _read_index(index_cls: type, path: str) -> tuple:
    """Load an index and its row ids. Postings arrays are not upcast, since most entries are never accessed."""
    archive = _read(path)
    arrays = [
        archive[name] if name in ("rows", "counts") else archive[name].astype(np.int64)
        for name in index_cls._fields
    ]
    return index_cls(*arrays), pa.array(
        archive["ids"].astype(np.int64), mask=archive["unnamed"].astype(bool)
    )
