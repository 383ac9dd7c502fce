"""Block-max WAND (Ding and Suel 2011) for a batch of queries over a single shard.

All posting lists are split at the same document boundaries, so a block is a range of documents and stores a maximum
impact for each list. Blocks are scanned in order as each query's threshold (its k-th best score so far) increases:

1. A query skips a block if the sum of its terms' block maxima is below its threshold.
2. Otherwise, a document is a *pivot* if the upper bounds of the lists containing it sum to at least the threshold. Here
   each block maximum is tightened to the document's own impact, rounded up in float32, which costs no more to sum.
3. Only pivots are scored exactly.

The cursor-based algorithm finds one pivot at a time; this vectorized version finds all pivots in a block for all
queries at once. Sparse lists have so few postings per block that their exact impacts are used as upper bounds.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemill.llm.bm25 import BM25, QueryPostings, InvertedIndex
from tidemill.llm.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)

BLOCK_ROWS = 256
# Round scores so that identical documents tie regardless of floating-point summation order.
DECIMALS = 6

# A posting list is dense in a block if at least 1 in this many (query, document) pairs share its term.
_DENSE_THRESHOLD_DIVISOR = 256
# Upper bounds are summed in float32 and compared with rounded scores; these margins cover both sources of error.
_SLACK, _ROUNDING = 1.001, 10.0**-DECIMALS
_HITS_SCHEMA = pa.schema(
    [("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.float64())]
)


class BlockMaxIndex(NamedTuple):
    """A shard's sorted ``terms``, their document ``frequencies``, document ``lengths`` and per-block posting lists.

    ``block_bounds`` holds the offsets of each block's lists, and ``list_bounds`` the offsets of each list's postings.
    Each list stores its index into ``terms``, its maximum term frequency and its minimum document length. The last two
    give an upper bound on its impacts that is valid for any corpus statistics.
    """

    terms: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray
    block_bounds: np.ndarray
    list_terms: np.ndarray
    list_max_counts: np.ndarray
    list_min_lengths: np.ndarray
    list_bounds: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def in_blocks(index: InvertedIndex) -> tuple[BlockMaxIndex, np.ndarray]:
    """Split an inverted index into blocks, returning the block-max index and its row permutation.

    Rows are sorted by their dominant common term (a proxy for language), then by descending length. This clusters
    similar documents in the same block, which tightens the block maxima, and raises thresholds early.
    """
    frequencies = np.diff(index.bounds)
    terms = parent_indices(index.bounds)
    order = _order_by_similarity(index)
    blocks, rows = np.divmod(np.argsort(order).astype(np.int32)[index.rows], BLOCK_ROWS)
    n_blocks = -(-len(order) // BLOCK_ROWS)
    posting_order = np.argsort(
        blocks.astype(np.min_scalar_type(n_blocks)), kind="stable"
    )
    blocks = blocks[posting_order]
    terms = terms[posting_order]
    counts = index.counts[posting_order]
    list_bounds = run_bounds(blocks, terms)
    list_starts = list_bounds[:-1]
    block_max_index = BlockMaxIndex(
        terms=index.terms,
        frequencies=frequencies,
        lengths=index.lengths[order],
        block_bounds=np.searchsorted(blocks[list_starts], np.arange(n_blocks + 1)),
        list_terms=terms[list_starts],
        list_max_counts=np.maximum.reduceat(counts, list_starts),
        list_min_lengths=np.minimum.reduceat(
            index.lengths[index.rows[posting_order]], list_starts
        ),
        list_bounds=list_bounds,
        rows=rows[posting_order],
        counts=counts,
    )
    return block_max_index, order


def _order_by_similarity(index: InvertedIndex) -> np.ndarray:
    frequencies = np.diff(index.bounds)[parent_indices(index.bounds)]
    dominant_term_keys = np.zeros(len(index.lengths), np.int64)
    np.maximum.at(
        dominant_term_keys, index.rows, index.counts * frequencies << 20 | frequencies
    )
    return np.lexsort((-index.lengths, -(dominant_term_keys % 2**20)))


class TopK:
    """Collector of the top ``k`` documents for each query. ``idf`` holds the corpus-wide IDF of each query term.

    ``scored`` counts the (query, document) pairs that were fully scored.
    """

    def __init__(self, queries: InvertedIndex, idf: np.ndarray, bm25: BM25, k: int):
        self._queries = queries
        self._idf = idf
        self._bm25 = bm25
        self._k = k
        self._order = _order_by_similarity(queries)
        self._askers = QueryPostings(
            np.argsort(self._order)[queries.rows], queries.bounds, len(queries.lengths)
        )
        self._partial = np.empty((BLOCK_ROWS, len(queries.lengths)))
        self._best = np.zeros((len(queries.lengths), k))
        self._hits = _HITS_SCHEMA.empty_table()
        self.scored = 0

    def search(self, shard: BlockMaxIndex, doc_ids: pa.Array) -> None:
        """Search a shard, carrying over the score thresholds from previous shards."""
        _, shard_term_idx, query_term_idx = np.intersect1d(
            shard.terms, self._queries.terms, assume_unique=True, return_indices=True
        )
        shard_to_query_term = np.full(len(shard.terms), -1)
        shard_to_query_term[shard_term_idx] = query_term_idx
        list_ids = np.flatnonzero(shard_to_query_term[shard.list_terms] >= 0)
        terms = shard_to_query_term[shard.list_terms[list_ids]]
        pair_counts = self._askers.sizes[terms] * np.diff(shard.list_bounds)[list_ids]
        is_dense = _DENSE_THRESHOLD_DIVISOR * pair_counts >= BLOCK_ROWS * len(
            self._best
        )
        dense_terms = np.unique(terms[is_dense])
        term_query_mask = self._askers.matrix(dense_terms, bool)

        for block_id, (start, stop) in enumerate(
            pairwise(np.searchsorted(list_ids, shard.block_bounds))
        ):
            rows = slice(block_id * BLOCK_ROWS, (block_id + 1) * BLOCK_ROWS)
            lengths = shard.lengths[rows]
            positions = np.arange(start, stop)
            dense_idx = positions[is_dense[positions]]
            sparse_idx = positions[~is_dense[positions]]
            sparse_scores = self._sparse_scores(
                shard, lengths, list_ids[sparse_idx], terms[sparse_idx]
            )
            block_mask = term_query_mask[np.searchsorted(dense_terms, terms[dense_idx])]
            queries, pivots, scores = self._score_pivots(
                shard,
                lengths,
                list_ids[dense_idx],
                terms[dense_idx],
                block_mask,
                sparse_scores,
            )
            self._admit(queries, doc_ids[rows].take(pivots), scores)

    def hits(self) -> pa.Table:
        """Return the top-k (query, doc_id, score) rows per query, breaking ties by ascending ID with nulls last."""
        hits = self._hits.sort_by(
            [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
        )
        queries = hits["query"].to_numpy()
        return hits.filter(
            np.arange(len(hits)) - np.searchsorted(queries, queries) < self._k
        )

    def _postings(
        self,
        shard: BlockMaxIndex,
        lengths: np.ndarray,
        list_ids: np.ndarray,
        terms: np.ndarray,
    ) -> tuple:
        """Return each posting's index into ``list_ids``, row within the block and score contribution."""
        sizes = shard.list_bounds[list_ids + 1] - shard.list_bounds[list_ids]
        postings = concat_ranges(shard.list_bounds[list_ids], sizes)
        parent_idx = np.repeat(np.arange(len(list_ids)), sizes)
        rows = shard.rows[postings].astype(np.intp)
        impacts = self._bm25.damped(
            shard.counts[postings], self._bm25.damping(lengths)[rows]
        )
        return parent_idx, rows, self._idf[terms][parent_idx] * impacts

    def _sparse_scores(
        self,
        shard: BlockMaxIndex,
        lengths: np.ndarray,
        list_ids: np.ndarray,
        terms: np.ndarray,
    ):
        """Compute the sparse lists' score contribution for each (row, query) pair in a block."""
        parent_idx, rows, weights = self._postings(shard, lengths, list_ids, terms)
        order = np.argsort(
            rows.astype(np.min_scalar_type(BLOCK_ROWS - 1)), kind="stable"
        )
        row_offsets = lengths_to_bounds(np.bincount(rows, minlength=len(lengths)))
        return self._askers.add_up(
            terms[parent_idx[order]], weights[order], row_offsets, self._partial
        )

    def _score_pivots(
        self,
        shard: BlockMaxIndex,
        lengths: np.ndarray,
        list_ids: np.ndarray,
        terms: np.ndarray,
        term_query_mask: np.ndarray,
        sparse_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries with pivots in a block, the pivot rows and their (query, pivot) score matrix."""
        impacts = self._bm25.impact(
            shard.list_max_counts[list_ids], shard.list_min_lengths[list_ids]
        )
        max_scores = _SLACK * self._idf[terms] * impacts
        max_scores = max_scores.astype(np.float32)
        thresholds = self._best[:, 0] - _ROUNDING
        term_query_mask = term_query_mask.astype(np.float32)
        block_upper_bounds = sparse_scores.max(axis=0) + max_scores @ term_query_mask
        active_queries = np.flatnonzero(
            (block_upper_bounds >= thresholds) & (block_upper_bounds > 0)
        )
        if not len(active_queries):
            return active_queries, active_queries, np.zeros((0, 0))

        parent_idx, rows, weights = self._postings(shard, lengths, list_ids, terms)
        dense_weights = np.zeros((len(lengths), len(list_ids)))
        dense_weights[rows, parent_idx] = weights
        # Queries are sorted by similarity, so nearly all queries between the first and last active one are active.
        span = slice(active_queries[0], active_queries[-1] + 1)
        term_query_mask, sparse_scores = (
            term_query_mask[:, span],
            sparse_scores[:, span],
        )
        dense_upper_bounds = (_SLACK * dense_weights).astype(
            np.float32
        ) @ term_query_mask
        is_pivot = np.array(
            [
                sparse + dense >= thresholds[span]
                for sparse, dense in zip(sparse_scores, dense_upper_bounds)
            ]
        )
        pivot_queries = np.intersect1d(
            np.flatnonzero(is_pivot.any(axis=0)),
            active_queries - active_queries[0],
            assume_unique=True,
        )
        pivots = np.flatnonzero(is_pivot.take(pivot_queries, axis=1).any(axis=1))

        scores = sparse_scores[np.ix_(pivots, pivot_queries)] + dense_weights[
            pivots
        ] @ term_query_mask.take(pivot_queries, axis=1).astype(float)
        self.scored += scores.size
        return active_queries[0] + pivot_queries, pivots, scores.T

    def _admit(
        self, queries: np.ndarray, doc_ids: pa.Array, scores: np.ndarray
    ) -> None:
        """Update the top-k thresholds with a block's scores and collect the documents that meet them."""
        is_competitive = (
            scores.max(axis=1, initial=0) >= self._best[queries, 0] - _ROUNDING
        )
        queries = queries[is_competitive]
        scores = scores[is_competitive].round(DECIMALS)
        self._best[queries] = np.partition(
            np.hstack([self._best[queries], scores]), -self._k
        )[:, -self._k :]
        query_idx, rows = np.nonzero(
            scores >= self._best[queries, :1].clip(min=_ROUNDING)
        )
        new_hits = pa.table(
            [
                self._order[queries[query_idx]],
                doc_ids.take(rows),
                scores[query_idx, rows],
            ],
            schema=_HITS_SCHEMA,
        )
        self._hits = pa.concat_tables([self._hits, new_hits])
        if len(self._hits) > 8 * self._best.size:
            self._hits = self.hits()
