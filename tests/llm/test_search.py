"""Test BM25 search against brute-force scoring of every query-document pair."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    split_words,
)
from tests.support import get_data_dir, make_df, collect_rows
from tidemill.llm import queries
from tidemill.llm.block_max import TopK, in_blocks
from tidemill.llm.bm25 import BM25, invert
from tidemill.llm.search import build_index, search


def brute_force_search(documents, query_rows, k):
    doc_term_counts = [
        (doc_id, Counter(split_words(text))) for doc_id, text in documents
    ]
    doc_frequencies = Counter(word for _, tf in doc_term_counts for word in tf)
    idf = {
        word: math.log(1 + (len(doc_term_counts) - count + 0.5) / (count + 0.5))
        for word, count in doc_frequencies.items()
    }
    mean_length = sum(tf.total() for _, tf in doc_term_counts) / len(doc_term_counts)

    def score_document(query_terms: set, tf: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return round(
            math.fsum(
                idf[word] * tf[word] * 2.2 / (tf[word] + norm)
                for word in query_terms & tf.keys()
            ),
            6,
        )

    for query_id, text in query_rows:
        query_terms = set(split_words(text))
        hits = [
            (doc_id, score_document(query_terms, tf))
            for doc_id, tf in doc_term_counts
            if query_terms & tf.keys()
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def make_queries(rows):
    return make_df("query_id long, text string", rows)


@pytest.mark.parametrize("shard_bytes", [30_000, 10**9])
def test_handles_ties_and_edge_case_rows_across_shard_sizes(shard_bytes):
    documents = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 60) if doc_id % 3 else generate_text(0, 40),
        )
        for doc_id in range(800)
    ]
    documents += make_edge_case_documents()
    query_rows = [
        *documents[:25],
        *make_edge_case_documents(),
        (5000, "unheard of"),
        (5001, "ka"),
    ]
    hits_df = search(
        build_index(make_corpus(documents), shard_bytes=shard_bytes),
        make_queries(query_rows),
        k=7,
        batch_bytes=80_000,
    )
    assert sort_rows(collect_rows(hits_df)) == sort_rows(
        brute_force_search(documents, query_rows, 7)
    )


def test_bm25_query_matches_brute_force(spark):
    documents = stored_rows("documents", "sf0.01")
    expected = brute_force_search(
        documents, [row for row in documents if row[0] % 20 == 0], 10
    )
    assert sorted(
        collect_rows(queries.bm25_search(spark, get_data_dir("sf0.01")))
    ) == sorted(expected)


def test_prunes_most_candidates_for_short_queries():
    documents = [
        (doc_id, generate_text(doc_id, 20 + doc_id % 50, vocabulary=1000))
        for doc_id in range(5000)
    ]
    query_rows = [
        (query_id, generate_text(-query_id, 4, vocabulary=1000))
        for query_id in range(5)
    ]
    index, query_index = (
        invert(pa.array([text for _, text in rows])) for rows in (documents, query_rows)
    )
    shard, doc_order = in_blocks(index)
    bm25 = BM25(len(documents), index.lengths.sum())
    top_k = TopK(
        query_index,
        bm25.idf(shard.frequencies[shard.terms.searchsorted(query_index.terms)]),
        bm25,
        k=3,
    )
    top_k.search(shard, pa.array(doc_order))
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in brute_force_search(documents, query_rows, 3)
    ]
    assert list(zip(*top_k.hits().to_pydict().values())) == expected
    assert top_k.scored < len(documents) * len(query_rows) / 2


def test_prunes_most_candidates_for_full_document_queries():
    documents = [
        (doc_id, generate_text(doc_id, 20 + doc_id % 50, vocabulary=1000))
        for doc_id in range(5000)
    ]
    query_rows = documents[:20]
    index, query_index = (
        invert(pa.array([text for _, text in rows])) for rows in (documents, query_rows)
    )
    shard, doc_order = in_blocks(index)
    bm25 = BM25(len(documents), index.lengths.sum())
    top_k = TopK(
        query_index,
        bm25.idf(shard.frequencies[shard.terms.searchsorted(query_index.terms)]),
        bm25,
        k=3,
    )
    top_k.search(shard, pa.array(doc_order))
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in brute_force_search(documents, query_rows, 3)
    ]
    assert list(zip(*top_k.hits().to_pydict().values())) == expected
    assert top_k.scored < len(documents) * len(query_rows) / 10


@pytest.mark.parametrize(
    ("documents", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_or_null_input_returns_no_hits(documents, asked):
    assert (
        collect_rows(search(build_index(make_corpus(documents)), make_queries(asked)))
        == []
    )
