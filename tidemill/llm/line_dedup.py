"""Exact and near-duplicate line removal using a segment-partition join (Li et al. 2011, Pass-Join).

If a line is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits. Each distinct
line is therefore indexed by its segments and length, and probes the index with the few substrings that could be a
segment of a line no longer than itself. Only the resulting candidate pairs are compared. The join uses only DataFrame
expressions.

Each distinct line is materialized once before the join, which shuffles hashes rather than text. A probe matches only
the first few lines of a bucket. In a *skewed* bucket, which holds more, this resolves the near duplicates of those
lines. The rest are joined again on a finer key, so no match is missed and the bucket is not expanded into all pairs.

Lines whose percentage-based edit threshold exceeds ``max_edits`` are handled by ``long_lines`` instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tidemill.functions.columns import add_up, optimization_barrier
from tidemill.llm.corpus import bind, digest, document_key, compute_num_partitions
from tidemill.llm.edit_distance import MAX_LIMIT, bounded_edit_distance, characters
from tidemill.llm.long_lines import (
    MAX_EDIT_PERCENT,
    EditThreshold,
    find_long_near_duplicates,
)
from tidemill.operators.relational import as_lookup_table, lookup_join, top_rows
from tidemill.storage import materialize

_GRAM, _SKETCH_WORDS = 4, 4


class _Probe(NamedTuple):
    """A substring that may match segment ``segment``, offset by ``shift``, of a line with ``shorter`` fewer chars."""

    shorter: int
    segment: int
    shift: int


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    bucket_limit: int = 4,
    edit_percent: int = 0,
) -> DataFrame:
    """Remove every line that is within the edit distance threshold of an earlier line in the corpus.

    The threshold is the greater of ``max_edits`` and ``edit_percent`` percent of the line's own length, rounded down.

    Lines are split on line feeds and ordered by doc_id (nulls last), then by line number. An earlier line counts as a
    match even if it is itself removed. Lines shorter than ``min_chars`` are removed only as exact duplicates, since any
    two of them are just a few edits apart. Blank lines are kept. ``bucket_limit`` is the size at which a bucket is
    treated as skewed; it affects only performance.

    Returns one row per input row: doc_id, ``text`` (the remaining text; nulls are preserved), ``n_lines`` (the original
    line count; an empty text has one line), ``n_exact`` and ``n_near`` (lines removed as exact and near duplicates),
    and the input row as the struct ``original``. Duplicate rows count as one document and are not deduplicated against
    each other.
    """
    if not 0 <= max_edits < min(min_chars, MAX_LIMIT + 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_LIMIT}, and less than min_chars"
        )
    if not 0 <= edit_percent <= MAX_EDIT_PERCENT:
        raise ValueError(f"edit_percent must be from 0 to {MAX_EDIT_PERCENT}")
    has_min_length = use_segment_join = col("length") >= min_chars
    if edit_percent:
        threshold = EditThreshold(
            edit_percent,
            max(min_chars, compute_num_partitions(100 * (max_edits + 1), edit_percent)),
        )
        use_segment_join = has_min_length & (
            col("length") < threshold.least_length + max_edits
        )
    first_occurrences = materialize(_get_first_occurrences(documents))
    texts = first_occurrences.select(
        "line_id", struct("document", "line_no").alias("position"), "line", "length"
    )
    near_duplicates = _find_near_duplicates(
        texts.filter(use_segment_join), max_edits, bucket_limit
    )
    if edit_percent:
        near_duplicates = near_duplicates.union(
            find_long_near_duplicates(
                texts.filter(has_min_length), threshold, bucket_limit
            )
        ).distinct()
    near_duplicates = as_lookup_table(
        materialize(near_duplicates.withColumn("is_near", lit(True)))
    )
    doc_summary = first_occurrences.join(near_duplicates, "line_id", "left").groupBy(
        "document"
    )
    doc_summary = doc_summary.agg(
        collect_list(when(col("is_near").isNull(), col("line_no"))).alias("unique"),
        count("is_near").alias("n_near"),
    )
    df = documents.select(
        document_key().alias("document"), struct("*").alias("original")
    )
    df = df.join(materialize(doc_summary), "document", "left")
    df = df.withColumn(
        "lines", optimization_barrier(_split_lines(col("original.text")))
    )
    lines = col("lines")
    n_near = coalesce("n_near", lit(0))
    blank_line_numbers = array_compact(
        transform(lines, lambda line, line_no: when(_is_blank(line), line_no))
    )
    df = df.withColumn(
        "kept", sort_array(concat(blank_line_numbers, coalesce("unique", array())))
    )
    text = array_join(transform("kept", lambda line_no: lines[line_no]), "\n")
    return df.select(
        "original.doc_id",
        when(col("original.text").isNotNull(), text).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        (size(lines) - size("kept") - n_near).alias("n_exact"),
        n_near.alias("n_near"),
        "original",
    )


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 20, edit_percent: int = 0
) -> DataFrame:
    """Deduplicate each document's text with ``dedup_lines`` and drop documents that lose all their non-blank lines.

    Documents whose text was already null or blank are kept.
    """
    text = col("text")
    deduped_df = dedup_lines(documents, max_edits, min_chars, edit_percent=edit_percent)
    deduped_df = deduped_df.select(optimization_barrier(text).alias("text"), "original")
    filtered_df = deduped_df.filter(
        text.isNull() | ~_is_blank(text) | _is_blank(col("original.text"))
    )
    return filtered_df.select(
        col("original").withField("text", col("text")).alias("row")
    ).select("row.*")


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _is_blank(text: Column) -> Column:
    return ~text.rlike(r"(?U)\S")


def _build_probes(max_edits: int) -> list[_Probe]:
    """Return the probes for a line's own segments, followed by those for other shifts and shorter lengths.

    At least one unchanged segment has no more edits than segments on either side of it, which bounds its shift.
    """
    segments = range(max_edits + 1)
    extra_probes = [
        _Probe(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]
    return [_Probe(0, segment, 0) for segment in segments] + extra_probes


def _get_first_occurrences(documents: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct non-blank line, with a generated id, its position and its length."""
    lines = documents.select(
        optimization_barrier(document_key()).alias("document"), "text"
    )
    lines = lines.select(
        "document", posexplode(_split_lines(col("text"))).alias("line_no", "line")
    )
    lines = lines.filter(~_is_blank(col("line"))).withColumn(
        "digest", digest(col("line"))
    )
    first_occurrences = top_rows(
        lines.select("*", "digest.*").drop("digest"),
        ["high", "low"],
        ["document", "line_no"],
        1,
    )
    length = F.length("line").cast("long").alias("length")
    return first_occurrences.select(
        monotonically_increasing_id().alias("line_id"),
        "document",
        "line_no",
        "line",
        length,
    )


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame:
    """Return the ids of distinct lines that are within ``max_edits`` of an earlier line."""

    def hash_probe(probe: _Probe) -> Column:
        length = col("length") - probe.shorter
        start, end = (
            floor(length * boundary / (max_edits + 1))
            for boundary in (probe.segment, probe.segment + 1)
        )
        return xxhash64(
            length,
            lit(probe.segment),
            substr("line", start + probe.shift + 1, end - start),
        )

    buckets = list(map(hash_probe, _build_probes(max_edits)))
    segments = explode(array(*buckets[: max_edits + 1]))
    index = lines.select(
        segments.alias("bucket"),
        col("line_id").alias("other_id"),
        "position.document.doc_id",
    )
    index = top_rows(index, ["bucket"], ["doc_id", "other_id"], bucket_limit)
    index = index.select(
        "bucket", "other_id", (col("place") == bucket_limit).alias("crowded")
    )
    probes = lines.select("line_id", explode(array(*buckets)).alias("bucket"))
    candidates = materialize(
        lookup_join(probes, index, ["bucket"]).filter("line_id != other_id OR crowded")
    )

    candidate_ids = materialize(
        candidates.select(
            explode(array("line_id", "other_id")).alias("line_id")
        ).distinct()
    )
    texts = materialize(
        lines.drop("length").join(
            as_lookup_table(candidate_ids), "line_id", "left_semi"
        )
    )
    duplicate_ids = materialize(_verify_candidate_pairs(candidates, texts, max_edits))
    skewed_buckets = candidates.filter("crowded").select("line_id", "bucket")
    if skewed_buckets.isEmpty():
        return duplicate_ids
    pairs = materialize(
        _find_skewed_bucket_pairs(skewed_buckets, texts, duplicate_ids, max_edits)
    )
    return duplicate_ids.union(_verify_candidate_pairs(pairs, texts, max_edits))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Verify each candidate pair once and return the id of the later line in each pair within ``max_edits``."""
    id_cols = ("line_id", "other_id")
    pairs = (
        pairs.select(least(*id_cols), greatest(*id_cols))
        .toDF(*id_cols)
        .filter("line_id != other_id")
        .distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, texts, ["line_id"]),
        texts.toDF("other_id", "other_position", "other"),
        ["other_id"],
    )
    matches = pairs.filter(
        bounded_edit_distance(col("line"), col("other"), max_edits).isNotNull()
    )
    later_id = when(col("position") > col("other_position"), col("line_id")).otherwise(
        col("other_id")
    )
    return matches.select(later_id.alias("line_id")).distinct()


def _find_skewed_bucket_pairs(
    skewed_buckets: DataFrame,
    texts: DataFrame,
    duplicate_ids: DataFrame,
    max_edits: int,
) -> DataFrame:
    """Pair each unresolved line in a skewed bucket with the bucket's earlier lines that may be within ``max_edits``.

    Lines in a skewed bucket differ at few positions, so finer segments would not separate them. The alphabet is
    partitioned instead: an edit affects at most two of ``2 * max_edits + 1`` character classes, so near duplicates have
    identical subsequences for at least one class. Among lines that share such a signature, a sketch prunes nearly all
    false positives in the join, before the pair is emitted as a row.
    """
    n_classes = 2 * max_edits + 1

    def hash_char_class(char_class: Column) -> Column:
        return xxhash64(
            char_class, F.filter("codes", lambda code: code % n_classes == char_class)
        )

    members = (
        skewed_buckets.groupBy("line_id")
        .agg(collect_set("bucket").alias("buckets"))
        .join(texts, "line_id")
    )
    members = members.join(
        duplicate_ids.withColumn("settled", lit(True)), "line_id", "left"
    )
    codes = transform(characters(col("line")), lambda character: F.ascii(character))
    signatures = transform(sequence(lit(0), lit(n_classes - 1)), hash_char_class)
    members = members.withColumn("codes", optimization_barrier(codes))
    members = members.withColumns({"readings": signatures, "sketch": _ngram_sketch()})
    keyed_df = materialize(members.drop("line", "codes")).withColumn(
        "bucket", explode("buckets")
    )
    keyed_df = keyed_df.withColumn("reading", explode("readings"))

    join_keys = ["bucket", "reading"]
    earlier_df = keyed_df.select(*join_keys, "line_id", "position", "sketch").toDF(
        *join_keys, "other_id", "earlier", "other"
    )
    sketch = col("sketch")
    other_sketch = col("other")
    hamming_distance = add_up(
        bit_count(sketch[word].bitwiseXOR(other_sketch[word]))
        for word in range(_SKETCH_WORDS)
    )
    is_candidate = (col("earlier") < col("position")) & (
        hamming_distance <= 2 * _GRAM * max_edits
    )
    return (
        keyed_df.filter("settled IS NULL")
        .join(earlier_df, join_keys)
        .filter(is_candidate)
        .select("line_id", "other_id")
    )


def _ngram_sketch() -> Column:
    """Build a bit sketch where each n-gram of ``codes`` flips one bit. An edit changes at most ``2 * _GRAM`` bits."""

    def build_word(gram_hashes: Column, word: int) -> Column:
        word_hashes = F.filter(
            gram_hashes, lambda gram: pmod(shiftright(gram, 6), _SKETCH_WORDS) == word
        )
        zero = lit(0).cast("long")
        one = lit(1).cast("long")
        return aggregate(
            word_hashes,
            zero,
            lambda acc, gram: acc.bitwiseXOR(call_function("shiftleft", one, gram)),
        )

    gram_hashes = transform(
        "codes", lambda _, i: F.hash(F.slice("codes", i + 1, _GRAM))
    )
    return bind(
        gram_hashes,
        lambda hashes: array(
            *[build_word(hashes, word) for word in range(_SKETCH_WORDS)]
        ),
    )
