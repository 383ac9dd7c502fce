"""Write a corpus as bit-packed token files, and read it back with Spark or by random access during training.

A store is a folder containing ``bit_packing`` files under ``tokens`` and a Parquet ``manifest`` with each file's name
and corpus offset. Each task attempt writes to unique file names, and only files listed in the manifest are read, so a
retried or speculative task can leave orphan files but cannot corrupt the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tidemill.llm.bit_packing import TokenFile, min_bit_width, serialize_token_file
from tidemill.llm.corpus import select_id_and_text
from tidemill.llm.ragged import to_binary_array, lengths_to_bounds, iter_batch_slices
from tidemill.llm.tokens import TOKEN_DTYPE, broadcast_encoder
from tidemill.operators.ordered import order_groups, running_sum
from tidemill.sources.folders import resolve_filesystem
from tidemill.storage import exists, materialize, qualify_path, write_once

_TOKENS_PER_READ = 2**21
_FILES_PER_TASK = 8


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_text_bytes: int = 16 * 2**20,
    block_tokens: int = 8192,
) -> None:
    """Tokenize each row, append ``end_id``, and write the token ids in ascending doc_id order.

    Null ids sort last, ties are broken by text hash, and duplicate rows are kept. A null or empty text produces only
    ``end_id``. Each file holds whole documents totalling up to ``file_text_bytes`` of text, or one larger document.
    ``folder`` must not already contain a store and must be accessible to executors through PyArrow.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        filesystem.create_dir(f"{root}/tokens")
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        bit_width = min_bit_width(get_encoder().vocabulary_size)
        for file_index, rows in enumerate(
            _group_batches_by_file(batches, file_text_bytes)
        ):
            name = f"tokens/{partition_id:06}-{file_index:05}-{attempt_id}.bin"
            ids, bounds = get_encoder().encode(rows["text"])
            with filesystem.open_output_stream(f"{root}/{name}") as file:
                file.writelines(
                    serialize_token_file(
                        rows["doc_id"].combine_chunks(),
                        ids,
                        bounds,
                        bit_width,
                        block_tokens,
                    )
                )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": partition_id,
                        "number": file_index,
                        "file": name,
                        "n_tokens": len(ids),
                    }
                ]
            )

    sorted_docs = select_id_and_text(documents).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    files = materialize(
        sorted_docs.mapInArrow(
            write_files, "part long, number long, file string, n_tokens long"
        )
    )
    files = (
        order_groups(files, [], ["part", "number"])
        .scan(end=running_sum("n_tokens"))
        .rows
    )
    manifest = files.select(
        "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens"
    )
    write_once(spark, f"{folder}/manifest", manifest.write.parquet)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, corpus offset ``start``, ``n_tokens``, and 32-bit token ``ids`` as binary."""
    folder = qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                file = TokenFile(source)
                for row_slice in iter_batch_slices(file.bounds, _TOKENS_PER_READ):
                    bounds = file.bounds[row_slice.start : row_slice.stop + 1]
                    ids = to_binary_array(
                        file.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                    )
                    columns = [
                        file.doc_ids[row_slice],
                        entry["start"] + bounds[:-1],
                        np.diff(bounds),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = spark.read.parquet(f"{folder}/manifest")
    n_tasks = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _FILES_PER_TASK
    )
    return manifest.repartition(n_tasks).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenStore:
    """Random-access reader for a token store, indexed by corpus offset. Does not require Spark."""

    def __init__(self, folder: str):
        self._filesystem, self._root = resolve_filesystem(folder)
        manifest = pq.read_table(
            f"{self._root}/manifest", filesystem=self._filesystem
        ).sort_by("start")
        self._files = manifest["file"].to_pylist()
        self._bounds = lengths_to_bounds(manifest["n_tokens"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``. The range may span documents and files."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"{start} to {stop} is not within the store's {len(self)} tokens"
            )
        chunks = [np.zeros(0, TOKEN_DTYPE)]
        for file_index in range(
            np.searchsorted(self._bounds, start, "right") - 1,
            np.searchsorted(self._bounds, stop),
        ):
            file_start, file_end = self._bounds[file_index : file_index + 2]
            with self._filesystem.open_input_file(
                f"{self._root}/{self._files[file_index]}"
            ) as source:
                chunks.append(
                    TokenFile(source).tokens(
                        max(start, file_start) - file_start,
                        min(stop, file_end) - file_start,
                    )
                )
        return np.concatenate(chunks)


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into one table per output file, preserving order."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        *full_slices, remainder = iter_batch_slices(
            lengths_to_bounds(pc.binary_length(rows["text"]).to_numpy() + 1), max_bytes
        )
        yield from (rows[row_slice] for row_slice in full_slices)
        pending = rows[remainder].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
