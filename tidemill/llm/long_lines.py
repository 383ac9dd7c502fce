"""Near-duplicate detection for lines whose edit distance threshold is a percentage of their length.

If a line is split into one more segment than its edit threshold, at least one segment is unchanged. Earlier lines are
indexed by *grams* (character n-grams of a fixed size) sampled at a regular stride, and each segment probes with enough
consecutive grams that an unchanged segment must match an indexed gram. The number of keys per line therefore grows
linearly with its length, whereas exact segments at every shift and length would be cubic in the number of edits.

That still produces a key every few characters, so keys are shuffled in packed batches of about ten bytes per key rather
than as rows. Candidate pairs are filtered by character counts before their texts are compared. A gram that matches a
line to too many others emits no pairs; these skewed buckets are handled by ``line_crowds``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    shiftright,
    substring,
    when,
    xxhash64,
)

from tidemill.llm.code_points import to_code_points, tallies, tally_gaps, within_edits
from tidemill.llm.corpus import compute_num_partitions
from tidemill.llm.line_crowds import find_near_duplicates_in_skewed_buckets
from tidemill.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    iter_batch_slices,
)
from tidemill.operators.relational import as_lookup_table, lookup_join, top_rows
from tidemill.storage import materialize, materialize_result

MAX_EDIT_PERCENT = 25

# Lines probe the index one length band at a time, so only a subset of the grams is on disk at once.
_BAND_CHARS, _MAX_BANDS = 32 * 2**20, 6
# Characters per packing batch, characters per join partition, and matches checked per batch.
_BUNDLE_CHARS = 2**21
_PART_CHARS = 2**22
_MATCHES = 2**18
_FILTER_SLOTS = 2**24
# A line goes to a skewed bucket if one of its grams exceeds either limit. Past the match limit, matches are not checked.
_PAIRS_PER_GRAM, _MATCHES_PER_GRAM = 32, 1024
# Materialized ids take many times their stored size once broadcast.
_WANTED_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BATCH_SCHEMA = "part int, asks boolean, size long, first_id long, gram binary, id_step binary, length binary, start binary"


@dataclass(frozen=True)
class EditThreshold:
    """Edit distance threshold of ``percent`` percent of the length, rounded down, for lengths >= ``least_length``."""

    percent: int
    least_length: int

    def edits(self, length: Column) -> Column:
        """Return the maximum edit distance at which a line of this length is a near duplicate of an earlier one."""
        return floor(length * self.percent / 100)

    @property
    def gram(self) -> int:
        """The gram size, equal to the segment length of the shortest line."""
        return max(
            1, 100 * self.least_length // (self.least_length * self.percent + 100)
        )

    def stride(self, length: Column) -> Column:
        """Return the number of grams per segment for a line of this length. Non-decreasing in ``length``."""
        return greatest(
            floor(100 * length / (length * self.percent + 100)) - self.gram + 1, lit(1)
        )


def find_long_near_duplicates(
    texts: DataFrame, threshold: EditThreshold, bucket_limit: int
) -> DataFrame:
    """Return the ``line_id`` of each line that is within ``threshold`` of a line at an earlier position.

    ``texts`` (line_id, position, line, length) is read several times, so it should be materialized. Gram batches are
    smallest when ids follow the storage order.
    """
    min_match_length = (
        threshold.least_length - threshold.least_length * threshold.percent // 100
    )
    lines, long_lines = (
        texts.filter(col("length") >= min_length)
        for min_length in (min_match_length, threshold.least_length)
    )

    def find_duplicates() -> DataFrame:
        line_stats = materialize(
            lines.withColumn("tally", arrow_udf(tallies, "binary")("line")).drop("line")
        )
        duplicate_ids = materialize(
            _verify_candidate_pairs(
                _find_affix_candidate_pairs(long_lines, threshold.gram, bucket_limit),
                line_stats,
                lines,
                threshold,
            )
        )
        band_candidates = [
            materialize(_find_candidate_pairs(lines, duplicate_ids, threshold, *band))
            for band in _compute_length_bands(long_lines)
        ]
        if not band_candidates:
            return duplicate_ids
        candidates = reduce(DataFrame.union, band_candidates)
        members = materialize(
            candidates.filter("asks IS NOT NULL")
            .withColumnRenamed("other_id", "crowd")
            .distinct()
        )
        skewed_duplicate_ids = find_near_duplicates_in_skewed_buckets(
            members, lines.withColumn("limit", threshold.edits(col("length")))
        )
        return duplicate_ids.union(skewed_duplicate_ids).union(
            _verify_candidate_pairs(
                candidates.filter("asks IS NULL"), line_stats, lines, threshold
            )
        )

    return materialize_result(texts.sparkSession, find_duplicates)


def _find_affix_candidate_pairs(
    lines: DataFrame, gram_size: int, bucket_limit: int
) -> DataFrame:
    """Pair each line with the first few sharing its prefix or suffix, to resolve large clusters without all pairs."""
    affix_hashes = [
        xxhash64(lit(start), substring("line", start, 2 * gram_size))
        for start in (1, -2 * gram_size)
    ]
    keyed_df = lines.select(
        "line_id", "position", explode(array(*affix_hashes)).alias("bucket")
    )
    shared_buckets = materialize(
        keyed_df.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    keyed_df = materialize(
        lookup_join(
            keyed_df, as_lookup_table(shared_buckets, _WANTED_BYTES), ["bucket"]
        )
    )
    earliest_df = top_rows(keyed_df, ["bucket"], ["position"], bucket_limit).select(
        "bucket", col("line_id").alias("other_id")
    )
    pairs = lookup_join(
        keyed_df.drop("position"), earliest_df.hint("merge"), ["bucket"]
    ).filter("line_id != other_id")
    return pairs.select("line_id", "other_id").distinct()


def _compute_length_bands(lines: DataFrame) -> Iterator[tuple[int, int, int]]:
    """Yield (min length, max length, character count) for bands that split the lines into similar amounts of text."""
    chars_by_length = sorted(lines.groupBy("length").agg(F.sum("length")).collect())
    total_chars = sum(n_chars for _, n_chars in chars_by_length)
    target_chars = total_chars / min(
        _MAX_BANDS, compute_num_partitions(total_chars, _BAND_CHARS)
    )
    band_chars = 0
    min_length = None
    for length, n_chars in chars_by_length:
        band_chars = band_chars + n_chars
        min_length = min_length or length
        if band_chars >= target_chars or length == chars_by_length[-1][0]:
            yield min_length, length, band_chars
            band_chars, min_length = 0, None


def _find_candidate_pairs(
    lines: DataFrame,
    duplicate_ids: DataFrame,
    threshold: EditThreshold,
    min_length: int,
    max_length: int,
    n_chars: int,
) -> DataFrame:
    """Pair each unresolved line in a band with all lines that share a gram at a shift the edit threshold allows."""
    length = col("length")
    percent = threshold.percent
    n_partitions = compute_num_partitions(n_chars, _PART_CHARS)
    band_df = lines.filter(
        length.between(
            min_length - min_length * percent // 100,
            max_length + max_length * percent // 100,
        )
    )
    band_df = band_df.join(
        as_lookup_table(duplicate_ids).withColumn("settled", lit(True)),
        "line_id",
        "left",
    )
    is_probe = length.between(min_length, max_length) & col("settled").isNull()
    # Index at the stride of the shortest line that could match, since its segments contain the fewest grams.
    min_probe_length = greatest(floor(100 * length / (100 + percent)), lit(min_length))
    segmented_df = band_df.select(
        "line",
        "line_id",
        "length",
        when(is_probe, threshold.edits(length) + 1).otherwise(0).alias("segments"),
        threshold.stride(length).alias("stride"),
        threshold.stride(min_probe_length).alias("index_stride"),
    )

    def pack_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                lengths_to_bounds(batch["length"].to_numpy()), _BUNDLE_CHARS
            ):
                yield from _build_gram_batches(
                    batch[chunk], threshold.gram, n_partitions
                )

    def match_grams(partition: pa.Table) -> pa.Table:
        return _match_partition_grams(partition, threshold)

    gram_batches = segmented_df.mapInArrow(
        pack_grams, _GRAM_BATCH_SCHEMA
    ).repartitionById(n_partitions, "part")
    return (
        gram_batches.groupBy("part")
        .applyInArrow(match_grams, "line_id long, other_id long, asks boolean")
        .distinct()
    )


def _build_gram_batches(
    batch: pa.RecordBatch, gram_size: int, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the probe grams and index grams of a batch of lines, packed into one row per side and partition."""
    codes, bounds = to_code_points(batch["line"], padding=8)
    code_bytes = (codes ^ codes >> 8).astype(np.uint8)
    words = np.ndarray(len(code_bytes) - 7, "<u8", code_bytes, strides=(1,))
    ids, lengths, segments, strides, index_strides = (
        column.to_numpy() for column in batch.columns[1:]
    )
    join_sides = {
        True: (segments, strides + gram_size - 1, strides),
        False: (
            (lengths - gram_size) // index_strides + 1,
            index_strides,
            np.ones_like(strides),
        ),
    }
    for is_probe, (counts, steps, widths) in join_sides.items():
        if not (counts := counts.clip(min=0)).any():
            continue
        segment_starts = concat_ranges(np.zeros_like(counts), counts) * np.repeat(
            steps, counts
        )
        starts = (
            concat_ranges(segment_starts, np.repeat(widths, counts))
            if is_probe
            else segment_starts
        )
        line_idx = np.repeat(np.arange(len(ids)), counts * widths)
        positions = bounds[line_idx] + starts
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, gram_size, 8):
            hashes += words[offset:][positions] << np.uint64(
                8 * max(0, offset + 8 - gram_size)
            )
            hashes ^= hashes >> np.uint64(32)
            hashes *= _HASH_MULTIPLIER
        partition_ids = (
            (hashes >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)
        ).astype(np.min_scalar_type(n_partitions))
        order = np.argsort(partition_ids, kind="stable")
        partition_bounds, line_idx = run_bounds(partition_ids[order]), line_idx[order]
        id_deltas = np.diff(ids[line_idx], prepend=0).view(np.uint64)
        id_deltas[partition_bounds[:-1]] = 0
        grams = (hashes ^ hashes >> np.uint64(32)).astype(np.uint32)[order]
        payloads = [
            grams,
            _downcast(id_deltas),
            _downcast(lengths)[line_idx],
            _downcast(starts)[order],
        ]
        headers = [
            partition_ids[order[partition_bounds[:-1]]].astype(np.int32),
            np.full(len(partition_bounds) - 1, is_probe),
            np.diff(partition_bounds),
        ]
        columns = [
            *headers,
            ids[line_idx[partition_bounds[:-1]]],
            *[to_binary_array(values, partition_bounds) for values in payloads],
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _GRAM_BATCH_SCHEMA.split(",")]
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _unpack_column(gram_batches: pa.Table, name: str) -> np.ndarray:
    rows = zip(gram_batches[name].to_pylist(), gram_batches["size"].to_pylist())
    return np.concatenate(
        [
            np.zeros(0, np.uint32),
            *[np.frombuffer(row, f"u{len(row) // size}") for row, size in rows],
        ]
    )


def _extract_gram_entries(
    gram_batches: pa.Table, grams: np.ndarray, other_grams: np.ndarray
) -> list[np.ndarray]:
    """Return the key (gram, then length), id, length and start of grams the other side may contain, sorted by key."""
    hash_filter = np.zeros(_FILTER_SLOTS, bool)
    hash_filter[other_grams & (_FILTER_SLOTS - 1)] = True
    gram_idx = np.flatnonzero(hash_filter[grams & (_FILTER_SLOTS - 1)])
    bounds = lengths_to_bounds(gram_batches["size"].to_numpy())
    id_offsets = np.cumsum(_unpack_column(gram_batches, "id_step").astype(np.int64))
    batch_idx = bounds.searchsorted(gram_idx, "right") - 1
    ids = (
        gram_batches["first_id"].to_numpy()[batch_idx]
        + id_offsets[gram_idx]
        - id_offsets[bounds[batch_idx]]
    )
    lengths, starts = (
        _unpack_column(gram_batches, name)[gram_idx].astype(np.int64)
        for name in ("length", "start")
    )
    keys = grams[gram_idx].astype(np.int64) << 31 | lengths
    order = np.argsort(keys)
    return [values[order] for values in (keys, ids, lengths, starts)]


def _match_partition_grams(partition: pa.Table, threshold: EditThreshold) -> pa.Table:
    """Join the probe and index grams of one partition, returning candidate pairs with ``asks`` set to null.

    If a gram would produce too many pairs, its lines are emitted individually instead: ``asks`` marks the probe side
    and ``other_id`` identifies the skewed bucket. The bucket id is the smallest line id indexed under the gram, so
    grams shared by the same lines usually map to the same bucket.
    """
    probes, index = (
        partition.filter(partition["asks"].to_numpy() == is_probe)
        for is_probe in (True, False)
    )
    grams = _unpack_column(probes, "gram")
    other_grams = _unpack_column(index, "gram")
    keys, ids, lengths, starts = _extract_gram_entries(probes, grams, other_grams)
    other_keys, other_ids, other_lengths, other_starts = _extract_gram_entries(
        index, other_grams, grams
    )
    max_edits = lengths * threshold.percent // 100
    segments_before = starts // np.maximum(
        100 * lengths // (lengths * threshold.percent + 100), threshold.gram
    )
    first_match = other_keys.searchsorted(keys - max_edits)
    counts = other_keys.searchsorted(keys + max_edits, "right") - first_match

    def build_table(
        line_ids: np.ndarray, match_ids: np.ndarray, is_probe: bool | None = None
    ) -> pa.Table:
        flags = pa.repeat(pa.scalar(is_probe, pa.bool_()), len(line_ids))
        return pa.table({"line_id": line_ids, "other_id": match_ids, "asks": flags})

    pair_tables = []
    is_skewed = counts > _MATCHES_PER_GRAM
    start_counts, end_counts = (
        np.bincount(bounds[is_skewed], minlength=len(other_ids) + 1)
        for bounds in (first_match, first_match + counts)
    )
    other_is_skewed, counts[is_skewed] = (
        np.cumsum(start_counts - end_counts)[:-1] > 0,
        0,
    )
    for chunk in iter_batch_slices(lengths_to_bounds(counts), _MATCHES):
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        other_idx = concat_ranges(first_match[chunk], counts[chunk])
        shift = other_starts[other_idx] - starts[probe_idx]
        length_diff = other_lengths[other_idx] - lengths[probe_idx]
        # At least one unchanged segment has no more edits than segments on either side of it.
        is_candidate = (np.abs(shift) <= segments_before[probe_idx]) & (
            np.abs(length_diff - shift)
            <= max_edits[probe_idx] - segments_before[probe_idx]
        )
        is_candidate &= ids[probe_idx] != other_ids[other_idx]
        probe_idx = probe_idx[is_candidate]
        other_idx = other_idx[is_candidate]
        is_skewed[chunk] |= (
            np.bincount(probe_idx - chunk.start, minlength=chunk.stop - chunk.start)
            > _PAIRS_PER_GRAM
        )
        within_limit = ~is_skewed[probe_idx]
        other_is_skewed[other_idx[~within_limit]] = True
        pair_tables.append(
            build_table(
                ids[probe_idx[within_limit]], other_ids[other_idx[within_limit]]
            )
        )
    gram_bounds = run_bounds(other_keys >> 31)
    bucket_ids = np.repeat(
        np.minimum.reduceat(other_ids, gram_bounds[:-1]), np.diff(gram_bounds)
    )
    skewed_probes = build_table(
        ids[is_skewed], bucket_ids[first_match[is_skewed]], True
    )
    return pa.concat_tables(
        [
            *pair_tables,
            skewed_probes,
            build_table(other_ids[other_is_skewed], bucket_ids[other_is_skewed], False),
        ]
    )


def _filter_by_line_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``lines`` with ``ids`` on ``line_id``. The ids are sent as a bitmap so lines rarely need a shuffle."""
    word = shiftright("line_id", 6)
    bit = expr("shiftleft(1L, int(line_id & 63))")
    bitmap = materialize(ids.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits")))
    in_bitmap = (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0)
    return lines.join(as_lookup_table(bitmap, _WANTED_BYTES), in_bitmap, "left_semi")


def _verify_candidate_pairs(
    pairs: DataFrame, line_stats: DataFrame, lines: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Return the ``line_id`` of each pair whose other line is earlier and within the edit threshold."""

    def join_both_sides(pairs: DataFrame, lookup_df: DataFrame) -> DataFrame:
        pairs = materialize(pairs.select("line_id", "other_id"))
        line_df = materialize(
            _filter_by_line_ids(
                lookup_df,
                pairs.select(explode(array("line_id", "other_id")).alias("line_id")),
            )
        )
        other_df = line_df.toDF(
            "other_id", *[f"other_{name}" for name in line_df.columns[1:]]
        )
        return lookup_join(
            lookup_join(pairs, line_df.hint("merge"), ["line_id"]),
            other_df.hint("merge"),
            ["other_id"],
        )

    max_edits = threshold.edits(col("length"))
    # An insertion or deletion changes only one character count, but also changes the length.
    count_distance = arrow_udf(tally_gaps, "long")("tally", "other_tally") + F.abs(
        col("length") - col("other_length")
    )
    pairs = (
        join_both_sides(pairs, line_stats)
        .filter(col("other_position") < col("position"))
        .filter(count_distance <= 2 * max_edits)
    )
    pairs = join_both_sides(pairs, lines.select("line_id", "length", "line"))
    return (
        pairs.filter(
            arrow_udf(within_edits, "boolean")("line", "other_line", max_edits)
        )
        .select("line_id")
        .distinct()
    )
