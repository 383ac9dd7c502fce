"""Near-duplicate line detection for skewed buckets, run inside tasks so pairs are never materialised as rows.

Each bucket (``crowd``) is split into *tiles* of a bounded number of query lines by a bounded number of candidates.
Every (query, candidate) pair falls in one tile, where a query stops at its first match. Most tiles are small, and an
alignment takes as many array operations for a few pairs as for thousands, so tiles are processed in *batches*.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidemill.llm.code_points import tallies, within_edits
from tidemill.llm.corpus import compute_num_partitions
from tidemill.llm.ragged import lengths_to_bounds, run_bounds, iter_batch_slices
from tidemill.operators.relational import (
    as_lookup_table,
    lookup_join,
    estimate_task_count,
)
from tidemill.storage import materialize

_TILE_KEYS = ("crowd", "height", "width")
_TILE_SIDE, _PAIRS_PER_TASK = 512, 2**20
_BATCH_CHARS, _CHARS_AT_ONCE = 2**21, 2**20


def find_near_duplicates_in_skewed_buckets(
    members: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the ``line_id`` of each query line that is a near-duplicate of an earlier candidate in its bucket.

    ``members`` (crowd, line_id, asks) must be materialised. Rows where ``asks`` is true are queries, and the rest are
    candidates. ``lines`` provides their position, line, length and edit distance ``limit``.
    """
    is_query = col("asks")
    axes = ("height", "width")
    counts = [count_if(is_query), count_if(~is_query)]
    tile_counts = [
        ceil(count / _TILE_SIDE).alias(axis) for axis, count in zip(axes, counts)
    ]
    sizes = materialize(
        members.groupBy("crowd").agg(
            *tile_counts, (counts[0] * counts[1]).alias("pairs")
        )
    )
    num_tasks = estimate_task_count(
        members, sizes.agg(F.sum("pairs")).first()[0], _PAIRS_PER_TASK
    )
    tiles = materialize(
        lookup_join(
            lines.join(as_lookup_table(members), "line_id"),
            as_lookup_table(sizes),
            ["crowd"],
        )
    )
    num_chars = tiles.agg(
        F.sum(col("length") * when(is_query, col("width")).otherwise(col("height")))
    ).first()[0]
    for axis, is_salted in zip(axes, (is_query, ~is_query)):
        salt = array(pmod(xxhash64("line_id"), axis))
        all_salts = sequence(lit(0), col(axis) - 1)
        tiles = tiles.withColumn(
            axis, explode(when(is_salted, salt).otherwise(all_salts))
        )
    batch_id = pmod(
        xxhash64(*_TILE_KEYS),
        num_tasks * compute_num_partitions(num_chars, num_tasks * _BATCH_CHARS),
    ).cast("int")
    batches = tiles.withColumn("batch", batch_id).repartitionById(num_tasks, "batch")
    return batches.groupBy("batch").applyInArrow(
        _find_batch_near_duplicates, "line_id long"
    )


def _find_batch_near_duplicates(batch: pa.Table) -> pa.Table:
    """Return the ids of the query lines that are within their edit distance limit of an earlier candidate.

    Candidates are prefiltered by character histogram, then verified in rounds of increasing size, most similar first.
    A line that appears in several tiles of the batch stops searching all of them at its first match.
    """
    batch = _sort_batch(batch)
    ids, is_query, lengths, limits = (
        batch[name].to_numpy() for name in ("line_id", "asks", "length", "limit")
    )
    ids, first_rows, line_idx = np.unique(ids, return_index=True, return_inverse=True)
    texts = batch["line"].take(first_rows).combine_chunks()
    histograms = np.frombuffer(b"".join(tallies(texts).to_pylist()), np.uint8).reshape(
        len(texts), -1
    )[line_idx]
    pending = {}
    for start, end in pairwise(
        run_bounds(*[batch[name].to_numpy() for name in _TILE_KEYS])
    ):
        for row in start + np.flatnonzero(is_query[start:end]):
            length_diff = np.abs(lengths[start:row] - lengths[row])
            candidates = np.flatnonzero(
                ~is_query[start:row]
                & (length_diff <= limits[row])
                & (line_idx[start:row] != line_idx[row])
            )
            deltas = histograms[start + candidates] - histograms[row]
            distances = (
                np.minimum(deltas, -deltas).sum(axis=1, dtype=np.int64)
                + length_diff[candidates]
            )
            pending[row] = line_idx[
                start
                + candidates[
                    np.argsort(distances)[
                        : np.count_nonzero(distances <= 2 * limits[row])
                    ]
                ]
            ]

    lengths, limits, is_duplicate, num_checked = (
        lengths[first_rows],
        limits[first_rows],
        np.zeros(len(ids), bool),
        0,
    )
    while pending := {
        row: candidates
        for row, candidates in pending.items()
        if len(candidates) > num_checked and not is_duplicate[line_idx[row]]
    }:
        chunks = [
            candidates[num_checked : 4 * num_checked + 1]
            for candidates in pending.values()
        ]
        pairs = np.repeat(line_idx[list(pending)], list(map(len, chunks))) * len(
            ids
        ) + np.concatenate(chunks)
        queries, candidates = np.divmod(np.unique(pairs), len(ids))
        for pair_slice in iter_batch_slices(
            lengths_to_bounds(lengths[queries]), _CHARS_AT_ONCE
        ):
            is_match = within_edits(
                texts.take(queries[pair_slice]),
                texts.take(candidates[pair_slice]),
                pa.array(limits[queries[pair_slice]]),
            )
            is_duplicate[queries[pair_slice][np.asarray(is_match)]] = True
        num_checked = 4 * num_checked + 1
    return pa.table({"line_id": ids[is_duplicate]})


def _sort_batch(batch: pa.Table) -> pa.Table:
    keys = batch.select([*_TILE_KEYS, "position"])
    while any(map(pa.types.is_struct, keys.schema.types)):
        keys = keys.flatten()
    return batch.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
