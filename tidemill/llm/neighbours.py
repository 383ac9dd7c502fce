"""Top BM25 neighbour search for seed documents over the unused documents of a sharded corpus.

Documents are numbered in id order. A *hit* is a single integer that packs the score into its high 32 bits and the
complement of the document number into its low 32 bits, so larger hits rank higher and there are no ties.

Tasks exchange seed terms and hits through files. The driver reads the hits for only a few seeds at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tidemill.llm.bm25 import BM25, QueryPostings, InvertedIndex
from tidemill.llm.corpus import compute_num_partitions
from tidemill.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from tidemill.sources.folders import resolve_filesystem
from tidemill.storage import qualify_path, create_scratch_folder

_MAX_DOC_NUMBER = 2**32 - 1
_NO_HIT = -1
_LEAST_GROUPS, _SHARDS_PER_GROUP = 6, 20
_HITS_PER_SEED = 2048
_LEAST_DEPTH = 32
_HITS_PER_SEARCH = 2**22
_HITS_PER_READ = 2**17
_BLOCK_ROWS = 512
# A term is scored by dense matrix multiplication if at least one in this many (seed, document) pairs shares it.
_DENSE_THRESHOLD_DIVISOR = 256
# Multiples of this step sum without rounding error, so identical documents tie regardless of summation order.
_WEIGHT_STEP = 2.0**-28


class Shard(NamedTuple):
    """Paths to a shard's ``rows``, ``terms`` and ``idf`` files, along with its document ``numbers``."""

    rows: str
    terms: str
    idf: str | None
    numbers: np.ndarray


class _Seeds(NamedTuple):
    """The sorted ``terms`` of a batch of seeds, with postings (``askers``) listing the seeds that contain each term."""

    terms: np.ndarray
    askers: QueryPostings


def write_columns(folder: str, **columns: np.ndarray | pa.Array) -> str:
    """Write columns to an Arrow file and return its path. The name is unique so task attempts never collide."""
    table = pa.table(columns)
    name = f"{uuid.uuid4().hex}.arrow"
    filesystem, root = resolve_filesystem(folder)
    with filesystem.open_output_stream(f"{root}/{name}") as file, pa.ipc.new_file(
        file, table.schema
    ) as writer:
        writer.write_table(table)
    return f"{folder}/{name}"


def read_columns(path: str) -> list[pa.Array]:
    """Read the columns written by ``write_columns``."""
    filesystem, location = resolve_filesystem(path)
    with filesystem.open_input_file(location) as file:
        columns = pa.ipc.open_file(file.read_buffer()).read_all().columns
    return [
        column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
        for column in columns
    ]


def write_forward_index(folder: str, index: InvertedIndex) -> str:
    """Write a forward index of each row's length, term indices and term counts, so searches can skip used rows."""
    order = np.argsort(
        index.rows.astype(np.min_scalar_type(len(index.lengths))), kind="stable"
    )
    bounds = lengths_to_bounds(np.bincount(index.rows, minlength=len(index.lengths)))
    term_idx = to_list_array(
        parent_indices(index.bounds)[order].astype(np.int32), bounds
    )
    counts = to_list_array(
        index.counts[order].astype(np.min_scalar_type(index.counts.max(initial=0))),
        bounds,
    )
    return write_columns(folder, lengths=index.lengths, places=term_idx, counts=counts)


class NeighbourSearch:
    """Searches all shards for up to ``max_seeds`` seeds at a time, using one task per shard group."""

    def __init__(self, spark: SparkSession, shards: list[Shard], bm25: BM25):
        if bm25.documents > _MAX_DOC_NUMBER:
            raise ValueError(f"a corpus may have at most {_MAX_DOC_NUMBER} documents")
        n_groups = min(
            len(shards),
            max(_LEAST_GROUPS, compute_num_partitions(len(shards), _SHARDS_PER_GROUP)),
        )
        self._spark = spark
        self._bm25 = bm25
        self._n_groups = n_groups
        self._groups = spark.sparkContext.broadcast(
            [shards[group::n_groups] for group in range(n_groups)]
        )
        self._depth = max(_LEAST_DEPTH, _HITS_PER_SEED // n_groups)
        self.max_seeds = max(1, _HITS_PER_SEARCH // (n_groups * self._depth))

    def rankings(
        self, seeds: np.ndarray, used_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the top-ranked unused documents for each seed. A ranking is empty only if all documents are used.

        Rankings are read lazily from a scratch folder.
        """
        bm25 = self._bm25
        top_k = self._depth
        n_seeds = len(seeds)
        folder = qualify_path(self._spark, create_scratch_folder(self._spark, "search"))

        def write_top_hits(
            shards: list[Shard], term_files: list[str], used_bitmap: np.ndarray
        ) -> Iterator[str]:
            queries = _read_seeds(term_files, n_seeds)
            top_hits = np.full((n_seeds, top_k), _NO_HIT, np.int64)
            for shard in shards:
                unused_rows = np.flatnonzero(
                    used_bitmap[shard.numbers >> 3] >> (shard.numbers & 7) & 1 == 0
                )
                for hits in _hits(shard, unused_rows, queries, bm25):
                    top_hits = np.hstack([top_hits, hits])
                    top_hits.partition(-top_k)
                    top_hits = top_hits[:, -top_k:]
            yield _write_hits(folder, top_hits)

        hit_files = self._in_groups(
            write_top_hits,
            self._term_files(seeds, folder),
            np.packbits(used_mask, bitorder="little"),
        )
        batch_size = compute_num_partitions(_HITS_PER_READ, len(hit_files) * top_k)
        for start in range(0, n_seeds, batch_size):
            for hits in np.stack(
                [
                    _read_hits(path, start, min(batch_size, n_seeds - start), top_k)
                    for path in hit_files
                ],
                axis=1,
            ):
                # Below any group's lowest hit, that group may have unreported documents that outrank the others' hits.
                exact_hits = hits[hits >= max(0, hits.min(axis=1).max())]
                yield _MAX_DOC_NUMBER - (np.sort(exact_hits)[::-1] & _MAX_DOC_NUMBER)

    def _term_files(self, seeds: np.ndarray, folder: str) -> list[str]:
        def write_seed_terms(shards: list[Shard], seeds: np.ndarray) -> Iterator[str]:
            terms_by_seed = {}
            for shard in shards:
                _, rows, seed_idx = np.intersect1d(
                    shard.numbers, seeds, assume_unique=True, return_indices=True
                )
                if len(rows):
                    terms, term_idx = (
                        read_columns(shard.terms)[0].to_numpy(),
                        read_columns(shard.rows)[1],
                    )
                    terms_by_seed.update(
                        zip(
                            seed_idx.tolist(),
                            (terms[term_idx[row].values.to_numpy()] for row in rows),
                        )
                    )
            if terms_by_seed:
                seed_idx = np.repeat(
                    np.array(list(terms_by_seed), np.int32),
                    list(map(len, terms_by_seed.values())),
                )
                yield write_columns(
                    folder,
                    terms=np.concatenate(list(terms_by_seed.values())),
                    askers=seed_idx,
                )

        return self._in_groups(write_seed_terms, seeds)

    def _in_groups(self, func: Callable[..., Iterator[str]], *args: Any) -> list[str]:
        """Run ``func(shards, *args)`` on every shard group and collect the paths it yields."""
        groups = self._groups
        broadcast_args = self._spark.sparkContext.broadcast(args)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in (
                group for batch in batches for group in batch["id"].to_pylist()
            ):
                for path in func(groups.value[group], *broadcast_args.value):
                    yield pa.record_batch([[path]], ["path"])

        tasks = self._spark.range(self._n_groups, numPartitions=self._n_groups)
        try:
            return [path for (path,) in tasks.mapInArrow(run, "path string").collect()]
        finally:
            broadcast_args.destroy()


def _read_seeds(paths: list[str], n_seeds: int) -> _Seeds:
    terms, seed_idx = map(np.concatenate, zip(*map(read_columns, paths)))
    order = np.argsort(terms)
    bounds = run_bounds(terms[order])
    return _Seeds(
        terms[order[bounds[:-1]]], QueryPostings(seed_idx[order], bounds, n_seeds)
    )


def _write_hits(folder: str, hits: np.ndarray) -> str:
    """Write one row of hits per seed as raw integers, so any range of seeds can be read independently."""
    (filesystem, root), name = resolve_filesystem(folder), f"{uuid.uuid4().hex}.hits"
    with filesystem.open_output_stream(f"{root}/{name}") as file:
        file.write(hits.astype("<i8").tobytes())
    return f"{folder}/{name}"


def _read_hits(path: str, start: int, n_seeds: int, top_k: int) -> np.ndarray:
    filesystem, location = resolve_filesystem(path)
    with filesystem.open_input_file(location) as file:
        return np.frombuffer(
            file.read_at(8 * top_k * n_seeds, 8 * top_k * start), "<i8"
        ).reshape(n_seeds, top_k)


def _hits(
    shard: Shard, rows: np.ndarray, seeds: _Seeds, bm25: BM25
) -> Iterator[np.ndarray]:
    """Score the given ``rows`` of a shard against all seeds, yielding one matrix of hits per block of rows."""
    if not len(rows):
        return
    lengths, term_idx, counts = (
        column.take(rows) for column in read_columns(shard.rows)
    )
    lengths, bounds, term_idx, counts = map(
        np.asarray, (lengths, term_idx.offsets, term_idx.values, counts.values)
    )
    terms = read_columns(shard.terms)[0].to_numpy()
    scaled_idf = (
        read_columns(shard.idf)[0].to_numpy() / _WEIGHT_STEP
        if len(terms)
        else np.zeros(0)
    )
    sizes = np.diff(bounds)
    query_postings = seeds.askers
    doc_freqs = np.bincount(term_idx, minlength=len(terms))
    present_idx = np.flatnonzero(doc_freqs > 0)
    shared_idx, query_term_idx = _intersect_sorted_indices(
        terms[present_idx], seeds.terms
    )
    shared_idx = present_idx[shared_idx]

    is_dense = _DENSE_THRESHOLD_DIVISOR * query_postings.sizes[
        query_term_idx
    ] * doc_freqs[shared_idx] >= query_postings.count * len(rows)
    query_matrix = query_postings.matrix(query_term_idx[is_dense], float)
    # A dense term's slot is its row in ``query_matrix``. Sparse slots follow, offset by the index in ``seeds.terms``.
    slots = np.full(len(terms), -1, np.int32)
    slots[shared_idx] = np.where(
        is_dense, np.cumsum(is_dense) - 1, len(query_matrix) + query_term_idx
    )
    damping = bm25.damping(lengths)
    score_buffer = np.empty((_BLOCK_ROWS, query_postings.count))

    for block in np.array_split(
        np.arange(len(rows)), compute_num_partitions(len(rows), _BLOCK_ROWS)
    ):
        postings = slice(bounds[block[0]], bounds[block[-1] + 1])
        block_bounds = lengths_to_bounds(sizes[block])
        block_terms = term_idx[postings].astype(np.intp)
        weights = bm25.damped(counts[postings], damping[block].repeat(sizes[block]))
        weights *= scaled_idf[block_terms]
        np.rint(weights, out=weights)
        weights *= _WEIGHT_STEP
        block_terms = slots[block_terms].astype(np.intp)
        dense_idx = np.flatnonzero(
            (block_terms >= 0) & (block_terms < len(query_matrix))
        )
        sparse_idx = np.flatnonzero(block_terms >= len(query_matrix))
        dense_weights = np.zeros((len(block), len(query_matrix)))
        dense_weights[
            parent_indices(dense_idx.searchsorted(block_bounds)), block_terms[dense_idx]
        ] = weights[dense_idx]
        scores = query_postings.add_up(
            block_terms[sparse_idx] - len(query_matrix),
            weights[sparse_idx],
            sparse_idx.searchsorted(block_bounds),
            score_buffer,
        )
        scores += dense_weights @ query_matrix
        hits = scores.astype(np.float32).view(np.int32).T.astype(np.int64, order="C")
        hits <<= 32
        hits |= _MAX_DOC_NUMBER - shard.numbers[rows[block]].astype(np.int64)
        yield hits


def _intersect_sorted_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two sorted, unique arrays. The stable sort is just a merge."""
    merged = np.concatenate([left, right])
    order = np.argsort(merged, kind="stable")
    merged = merged[order]
    match_idx = np.flatnonzero(merged[1:] == merged[:-1])
    return order[match_idx], order[match_idx + 1] - len(left)
