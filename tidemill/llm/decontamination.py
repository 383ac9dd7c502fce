"""Benchmark contamination detection with one Aho-Corasick automaton, in a single pass and without a shuffle.

Questions and answers are normalised and tokenised by ``words.Words``, and each n-gram of ``window`` words in an item
becomes a pattern. Every word is encoded as two symbols that represent its index in the benchmark's vocabulary. This
makes the automaton several times smaller and faster than a character-level one, and each match position maps to a
word whose offsets in the original text are known.
"""

from __future__ import annotations

import math
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    flatten,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tidemill.llm.corpus import document_key, compute_num_partitions, cache_per_worker
from tidemill.llm.ragged import to_struct_array
from tidemill.llm.words import Words, apply_words_udf
from tidemill.operators.relational import union_all
from tidemill.storage import materialize

_OVERLAP_SCHEMA = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, end: long>>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_words_per_hit: int = 20,
    **options: int,
) -> DataFrame:
    """Return doc_id, the overlap fields of ``find_benchmark_overlaps`` and a ``contaminated`` flag for each input row.

    A document is contaminated if it has matched words, and at least one in ``max_words_per_hit`` of its words matches.
    """
    is_contaminated = _is_contaminated(col("overlap"), max_words_per_hit).alias(
        "contaminated"
    )
    return find_benchmark_overlaps(documents, benchmark, **options).select(
        "row.doc_id", "overlap.*", is_contaminated
    )


def remove_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    max_words_per_hit: int = 20,
    **options: int,
) -> DataFrame:
    """Filter out the rows that ``find_contamination`` flags as contaminated. Null and empty texts are kept."""
    overlaps = find_benchmark_overlaps(documents, benchmark, **options)
    return overlaps.filter(~_is_contaminated(col("overlap"), max_words_per_hit)).select(
        "row.*"
    )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    automaton_bytes: int = 2**20,
) -> DataFrame:
    """Return each input ``row`` with a struct describing its benchmark ``overlap``: (n_words, n_hit, items, spans).

    ``benchmark`` has item_id and text columns; an item's question and answer may be one row or several. A text shorter
    than ``window`` words yields one pattern, and a text with no words yields none. A word covered by any pattern match
    is a *hit*. ``items`` holds the ids of the matched items, sorted as strings; an item with a null id produces hits
    but is not listed. ``spans`` holds the runs of consecutive hits, as code point offsets into the original text.

    Every worker holds the automaton, at up to 400 bytes per byte of benchmark. A benchmark larger than
    ``automaton_bytes`` is therefore split into shards, each needing its own pass, with the same result. Set that limit
    as high as worker memory allows.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    num_shards = compute_num_partitions(
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0],
        automaton_bytes,
    )
    keyed_docs = documents.select(
        struct("*").alias("row"), document_key().alias("document"), "text"
    )
    if num_shards == 1:
        return keyed_docs.select("row", _scan_overlaps(items, window))

    shard_id = pmod(xxhash64(*items.columns), num_shards)
    scans = (
        keyed_docs.select(
            "document", _scan_overlaps(items.distinct().filter(shard_id == i), window)
        )
        for i in range(num_shards)
    )
    hits_by_doc = union_all(
        materialize(scan.filter("overlap.n_hit > 0")) for scan in scans
    ).groupBy("document")
    agg_exprs = [
        array_distinct(flatten(collect_set(f"overlap.{name}"))).alias(name)
        for name in ("items", "spans")
    ]
    keyed_docs = keyed_docs.join(
        materialize(hits_by_doc.agg(*agg_exprs)), "document", "left"
    )
    return keyed_docs.select(
        "row",
        apply_words_udf(_merge_overlaps, _OVERLAP_SCHEMA, "items", "spans").alias(
            "overlap"
        ),
    )


def _scan_overlaps(items: DataFrame, window: int) -> Column:
    get_matcher = cache_per_worker(
        items.sparkSession, _Matcher, *items.toArrow().to_pydict().values(), window
    )
    return apply_words_udf(
        lambda words: get_matcher().scan(words), _OVERLAP_SCHEMA
    ).alias("overlap")


def _merge_overlaps(words: Words, items: pa.Array, spans: pa.Array) -> pa.Array:
    return _build_overlap_structs(
        words, words.within(spans), [sorted(ids or ()) for ids in items.to_pylist()]
    )


def _build_overlap_structs(
    words: Words, hit_mask: np.ndarray, items: list[list[str]]
) -> pa.Array:
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=np.diff(np.searchsorted(np.flatnonzero(hit_mask), words.bounds)),
        items=pa.array(items, pa.list_(pa.string())),
        spans=words.spans(hit_mask),
    )


def _is_contaminated(overlap: Column, max_words_per_hit: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        max_words_per_hit * overlap["n_hit"] >= overlap["n_words"]
    )


class _Matcher:
    """An Aho-Corasick matcher over benchmark n-grams that tracks each pattern's word count and item ids."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        words = Words(pa.array(texts, pa.string()))
        self._vocabulary = words.vocabulary
        symbols = self._symbols(words)
        items_by_pattern = defaultdict(set)
        for item_id, text_start, text_end in zip(
            item_ids, words.bounds, words.bounds[1:]
        ):
            length = min(window, text_end - text_start)
            for start in range(text_start, text_end - length + 1) if length else ():
                items_by_pattern[symbols[2 * start : 2 * (start + length)]].add(item_id)
        self._patterns = [
            (len(pattern) // 2, tuple(items - {None}))
            for pattern, items in items_by_pattern.items()
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def scan(self, words: Words) -> pa.Array:
        symbols = self._symbols(words)
        bounds = words.bounds.tolist()
        hit_mask = np.zeros(len(words.codes), bool)
        items = []
        for start, end in zip(bounds, bounds[1:]):
            matched_patterns = set()
            for last_symbol, pattern_id in (
                self._automaton.iter(symbols[2 * start : 2 * end])
                if self._patterns
                else ()
            ):
                match_end = start + last_symbol // 2 + 1
                hit_mask[match_end - self._patterns[pattern_id][0] : match_end] = True
                matched_patterns.add(pattern_id)
            items.append(
                sorted(
                    {
                        item
                        for pattern_id in matched_patterns
                        for item in self._patterns[pattern_id][1]
                    }
                )
            )
        return _build_overlap_structs(words, hit_mask, items)

    def _symbols(self, words: Words) -> str:
        """Encode each word as an (odd, even) symbol pair so matches align with words. Unknown words share one pair."""
        word_ids = (
            pc.index_in(words.vocabulary, value_set=self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        high, low = np.divmod(word_ids, math.isqrt(len(self._vocabulary)) + 1)
        pairs = (
            np.stack([2 * high + 1, 2 * low + 2], axis=1)
            .astype("<u2")
            .view("<u4")
            .ravel()
        )
        return pairs[words.codes].tobytes().decode("utf-16-le")
