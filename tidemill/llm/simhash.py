"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh 2016).

For a Hamming radius r there are 2^(r+1) - 1 bit masks, built so that any r bits are all excluded by at least one mask.
Two fingerprints within the radius therefore collide under some mask, so there are no false negatives. Fingerprints are
deduplicated first. Buckets too large for one task are split recursively with a new covering of their unmasked bits.
Tasks compare fingerprints within each bucket and emit about one edge per fingerprint rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from tidemill.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tidemill.llm.corpus import document_key
from tidemill.llm.ragged import run_bounds
from tidemill.operators.relational import lookup_join, spread, union_all
from tidemill.storage import materialize

_SEED = 42
_ALL_BITS = 2**64 - 1
_BUCKET_KEYS = ["mask", "key"]
_HASHES_PER_STEP = 2**15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes (seed 42).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    Null texts and texts without words have fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending ``base_mask``, such that at least one excludes any ``radius`` other bits.

    Each free bit is assigned a non-zero vector of radius + 1 bits. The mask for a non-zero vector v selects the bits
    whose vector has an odd dot product with v, and any ``radius`` vectors are orthogonal to some v. Unit vectors are
    assigned first, so every mask adds at least one bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    masks = [
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return (
        np.array([mask | base_mask & _ALL_BITS for mask in masks], np.uint64)
        .view(np.int64)
        .tolist()
    )


def find_fingerprint_components(
    fingerprints: DataFrame, radius: int = 4, max_bucket: int = 4096
) -> DataFrame:
    """Map each ``fingerprint`` to its ``root``, the minimum of its connected component. Roots themselves are omitted.

    ``max_bucket`` caps the number of fingerprints a task compares in one bucket. It does not affect the result.
    """
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "the radius cannot be negative, and max_bucket must be at least 2 to its power"
        )
    spark = fingerprints.sparkSession
    distinct = spread(materialize(fingerprints.select("fingerprint").distinct()))
    entries = _explode_to_buckets(
        distinct.withColumn("cover", lit(build_covering_masks(radius)))
    )
    finalized = []
    while True:
        hot_keys = materialize(
            entries.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > max_bucket)
            .drop("count")
        )
        # Safe to collect: the number of masks depends on the radius and split depth, not on the data size.
        masks = [mask for (mask,) in hot_keys.select("mask").distinct().collect()]
        if not masks:
            break
        finalized.append(entries.join(hot_keys, _BUCKET_KEYS, "left_anti"))
        hot_entries = materialize(
            entries.join(hot_keys, _BUCKET_KEYS, "left_semi").drop("key").distinct()
        )
        covers = pa.table(
            {
                "mask": masks,
                "cover": [build_covering_masks(radius, mask) for mask in masks],
            }
        )
        entries = _explode_to_buckets(
            hot_entries.join(broadcast(spark.createDataFrame(covers)), "mask")
        )
    buckets = (
        union_all([*finalized, entries])
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions("key", "mask")
    )
    edges = buckets.select(*_BUCKET_KEYS, "fingerprint").mapInArrow(
        partial(_link_buckets, radius=radius), EDGE_SCHEMA
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return doc_id, ``fingerprint`` and ``component_id`` (the cluster's minimum doc_id) for each input row.

    Fingerprints within Hamming distance ``radius`` are clustered transitively. Texts without words have fingerprint
    zero, which matches like any other. Null ids are ignored, so component_id is null only if all of a cluster's ids are.
    """
    clusters = _assign_clusters(documents, shingle_words, radius)
    component_ids = clusters.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return lookup_join(clusters, component_ids, ["root"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest doc_id with nulls last."""
    canonical = (
        _assign_clusters(documents, shingle_words, radius)
        .groupBy("root")
        .agg(F.min("document").alias("document"))
    )
    rows = documents.select(document_key().alias("document"), struct("*").alias("row"))
    rows = rows.join(materialize(canonical), "document", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return rows.withColumn("number", row_number).filter("number = 1").select("row.*")


def _assign_clusters(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's key, its fingerprint and the ``root`` fingerprint of its connected component."""
    simhash = fingerprint(col("text"), shingle_words)
    fingerprints = materialize(
        documents.select(document_key().alias("document"), simhash.alias("fingerprint"))
    )
    clusters = lookup_join(
        fingerprints,
        find_fingerprint_components(fingerprints, radius),
        ["fingerprint"],
        "left",
    )
    return clusters.withColumn("root", coalesce("root", "fingerprint"))


def _explode_to_buckets(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one bucket entry per mask in its ``cover``."""
    entries = fingerprints.select(
        "fingerprint", explode(col("cover").cast("array<long>")).alias("mask")
    )
    return entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(digests, _HASHES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        pairs
        for rows in _iter_complete_buckets(batches)
        for pairs in _find_close_pairs(*rows, radius)
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, key, fingerprint) rows so that no bucket spans two batches."""
    remainder = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [remainder, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_bucket_start = run_bounds(rows[0], rows[1])[-2]
        yield rows[:, :last_bucket_start]
        remainder = rows[:, last_bucket_start:]
    yield remainder


def _find_close_pairs(
    masks: np.ndarray, keys: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield same-bucket pairs within Hamming distance ``radius``, vectorized over all buckets for each row offset."""
    bounds = run_bounds(masks, keys)
    rows = np.arange(len(fingerprints))
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    offset = 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        pairs = np.stack([fingerprints[rows], fingerprints[rows + offset]])
        diff_bits = pairs[0] ^ pairs[1]
        for _ in range(radius):
            diff_bits &= diff_bits - 1
        yield pairs[:, diff_bits == 0]
        offset += 1
