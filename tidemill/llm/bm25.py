"""BM25 scoring and a per-shard inverted index. Terms are the 64-bit hashes of ``words.Words``."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemill.llm.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
    iter_batch_slices,
)
from tidemill.llm.words import Words, chunk_texts, hash_words

# Number of (posting, query) matches expanded per batch, sized to fit in the CPU cache.
_MEETINGS = 2**15


@dataclass(frozen=True)
class BM25:
    """Okapi BM25 for a corpus. A score is the sum of IDF times impact over a query's distinct terms."""

    documents: int
    words: int
    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each term. It is always positive."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def impact(self, term_freqs: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the term-frequency component of the score, given document lengths in words."""
        return self.damped(term_freqs, self.damping(doc_lengths))

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the term frequency at which impact reaches half its maximum."""
        relative_length = doc_lengths * (self.documents / max(self.words, 1))
        return self.k1 * (1 - self.b + self.b * relative_length)

    def damped(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Compute ``impact`` from length norms precomputed by ``damping``."""
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norms)


class InvertedIndex(NamedTuple):
    """Sorted ``terms`` with posting lists delimited by ``bounds``: ascending ``rows`` and their term ``counts``.

    A row is a document's index within the shard, and ``lengths`` holds each row's word count.
    """

    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def by_row(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward index: each row's distinct terms as indices into ``terms``, and the row offsets."""
        keys = np.sort(self.rows.astype(np.int64) << 32 | parent_indices(self.bounds))
        return keys.astype(np.int32), lengths_to_bounds(
            np.bincount(self.rows, minlength=len(self.lengths))
        )


class QueryPostings:
    """An inverted index over ``count`` queries. ``bounds`` delimits the posting lists; ``sizes`` has their lengths."""

    def __init__(self, query_ids: np.ndarray, bounds: np.ndarray, count: int):
        self.count, self.sizes = count, np.diff(bounds)
        self._queries = query_ids.astype(np.min_scalar_type(count))
        self._bounds = bounds

    def matrix(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Return the (term, query) incidence matrix, with 1 where the query contains the term."""
        incidence = np.zeros((len(terms), self.count), dtype)
        incidence.reshape(-1)[
            self._of(terms)
            + np.repeat(np.arange(len(terms)) * self.count, self.sizes[terms])
        ] = 1
        return incidence

    def add_up(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        out: np.ndarray,
    ) -> np.ndarray:
        """For each (row, query), sum the ``weights`` of the row's ``terms`` that appear in the query.

        ``bounds`` delimits each row's postings. The sums overwrite the leading rows of ``out``.
        """
        sizes = self.sizes[terms]
        match_bounds = lengths_to_bounds(sizes)[bounds]
        for rows in iter_batch_slices(match_bounds, _MEETINGS):
            postings = slice(bounds[rows.start], bounds[rows.stop])
            query_ids = self._of(terms[postings])
            match_weights = weights[postings].repeat(sizes[postings])
            offsets = (
                match_bounds[rows.start : rows.stop + 1] - match_bounds[rows.start]
            )
            for row, (start, end) in enumerate(pairwise(offsets.tolist()), rows.start):
                out[row] = np.bincount(
                    query_ids[start:end], match_weights[start:end], self.count
                )
        return out[: len(bounds) - 1]

    def _of(self, terms: np.ndarray) -> np.ndarray:
        """Return the ids of the queries containing each term, concatenated in the order of ``terms``."""
        return self._queries.take(concat_ranges(self._bounds[terms], self.sizes[terms]))


def invert(texts: pa.Array | pa.ChunkedArray) -> InvertedIndex:
    """Build an inverted index over one or more texts."""
    chunks = [
        (words.vocabulary, words.codes, np.diff(words.bounds))
        for words in map(Words, chunk_texts(texts))
    ]
    vocabs, codes, lengths = zip(*chunks)
    merged = pa.concat_arrays(vocabs).dictionary_encode()
    terms, term_ids = np.unique(hash_words(merged.dictionary), return_inverse=True)
    term_ids = np.split(
        term_ids[merged.indices.to_numpy()] << 32,
        lengths_to_bounds(list(map(len, vocabs)))[1:-1],
    )
    lengths = np.concatenate(lengths)
    keys = np.concatenate(
        [
            chunk_term_ids[chunk_codes]
            for chunk_term_ids, chunk_codes in zip(term_ids, codes)
        ]
    )
    keys |= np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    keys.sort()
    runs = run_bounds(keys)
    keys = keys[runs[:-1]]
    return InvertedIndex(
        terms,
        run_bounds(keys >> 32),
        keys.astype(np.int32),
        np.diff(runs).astype(np.int32),
        lengths,
    )
