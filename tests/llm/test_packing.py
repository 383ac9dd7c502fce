"""Test that sequence packing round-trips every token and places nearest neighbours together."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    stored_rows,
)
from tests.llm.test_search import brute_force_search
from tests.llm.test_tokens import WORD_LEVEL, checksum, reference_token_ids
from tests.support import get_data_dir, collect_rows
from tidemill.llm import neighbours, queries
from tidemill.llm.bm25 import BM25, invert
from tidemill.llm.packing import pack_sequences
from tidemill.llm.tokens import TOKEN_DTYPE, tokenizer_path
from tidemill.llm.words import hash_words


def collect_packed_sequences(documents_df, **options):
    sequences_df = pack_sequences(
        documents_df, tokenizer_path(WORD_LEVEL), end_id=1, **options
    )
    return sorted(collect_rows(sequences_df), key=lambda row: row[0])


def test_edge_case_rows_round_trip_across_shards():
    documents = [
        (doc_id, generate_text(doc_id % 70, doc_id % 70)) for doc_id in range(200)
    ] + make_edge_case_documents()
    sequences = collect_packed_sequences(
        make_corpus(documents), length=100, pad_id=9, shard_bytes=70_000
    )
    restored = []
    for _, n_tokens, content, pieces in sequences:
        token_ids = np.frombuffer(content, TOKEN_DTYPE).tolist()
        offset = 0
        assert token_ids[n_tokens:] == [9] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
        for piece in pieces:
            if piece["start"] == 0:
                restored.append((piece["doc_id"], piece["doc_tokens"], []))
            assert (piece["offset"], piece["start"]) == (offset, len(restored[-1][2]))
            restored[-1][2].extend(token_ids[offset : offset + piece["length"]])
            offset += piece["length"]
        assert offset == n_tokens

    doc_ids, texts = zip(*documents)
    token_ids = reference_token_ids(WORD_LEVEL, texts, 1)
    assert sort_rows(restored) == sort_rows(
        zip(doc_ids, map(len, token_ids), token_ids)
    )
    shards = {row[0] >> 32 for row in sequences}
    assert len(shards) > 2 and sum(row[1] < 100 for row in sequences) <= len(shards)
    assert (
        collect_packed_sequences(
            make_corpus(documents[::-1]).coalesce(1),
            length=100,
            pad_id=9,
            shard_bytes=70_000,
        )
        == sequences
    )


def test_each_sequence_contains_nearest_unused_neighbours_of_its_seed():
    documents = [(doc_id, generate_text(doc_id, 25 + doc_id)) for doc_id in range(60)]
    used_ids = set()
    for *_, pieces in collect_packed_sequences(make_corpus(documents), length=512):
        seed_id, *neighbour_ids = [piece["doc_id"] for piece in pieces]
        ranking = [
            row[2]
            for row in brute_force_search(documents, [documents[seed_id]], 60)
            if row[2] not in {seed_id, *used_ids}
        ]
        assert neighbour_ids == ranking[: len(neighbour_ids)]
        used_ids |= {seed_id, *neighbour_ids}
    assert len(used_ids) == 60


@pytest.mark.parametrize("depth", [1, 100])
def test_multi_shard_chain_matches_single_shard_chain(monkeypatch, depth):
    monkeypatch.setattr("tidemill.llm.neighbours._HITS_PER_SEED", depth)
    monkeypatch.setattr("tidemill.llm.neighbours._LEAST_DEPTH", depth)
    documents_df = make_corpus(
        [(doc_id, generate_text(doc_id % 20, 15 + doc_id % 20)) for doc_id in range(24)]
        + [(None, None)]
    )
    assert collect_packed_sequences(
        documents_df, length=512, shard_bytes=3000
    ) == collect_packed_sequences(documents_df, length=512)


def test_parallel_chains_select_nearest_unused_neighbours_across_shards(monkeypatch):
    monkeypatch.setattr("tidemill.llm.packing._CHAIN_SEQUENCES", 4)
    documents = [(doc_id, generate_text(doc_id, 25 + doc_id)) for doc_id in range(60)]
    actual, token_counts = defaultdict(list), {}
    for sequence_id, *_, pieces in collect_packed_sequences(
        make_corpus(documents), length=512, shard_bytes=8000
    ):
        actual[sequence_id >> 32] += [
            piece["doc_id"] for piece in pieces if piece["start"] == 0
        ]
        token_counts |= {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}

    expected = {chain: [] for chain in actual}
    seeds = {}
    unused_ids = set(range(60))

    def count_tokens(chain):
        return sum(token_counts[doc_id] for doc_id in expected[chain])

    def append_to_chain(chain, doc_id):
        expected[chain].append(doc_id)
        unused_ids.remove(doc_id)
        return doc_id

    while unused_ids:
        chain_order = sorted(expected, key=count_tokens)
        for chain in chain_order:
            while unused_ids and count_tokens(chain) % 512 == 0:
                seeds[chain] = append_to_chain(chain, min(unused_ids))
        for chain in chain_order:
            sequence_index = count_tokens(chain) // 512
            for _, _, doc_id, _ in brute_force_search(
                documents, [documents[seeds[chain]]], 60
            ):
                if (
                    doc_id in unused_ids
                    and count_tokens(chain) // 512 == sequence_index
                ):
                    seeds[chain] = append_to_chain(chain, doc_id)
    assert len(actual) > 2 and actual == expected


@pytest.mark.parametrize("shard_bytes", [300, 2**20])
def test_rare_word_keeps_its_idf_when_low_hash_bits_collide(shard_bytes):
    words = [f"w{i}" for i in range(5000)]
    words_by_low_bits = defaultdict(list)
    for word, word_hash in zip(words, hash_words(pa.array(words))):
        words_by_low_bits[word_hash % 2**20].append(word)
    rare, common = next(
        bucket for bucket in words_by_low_bits.values() if len(bucket) == 2
    )
    texts = [
        f"{rare} middling",
        "middling",
        "middling",
        rare,
        *[common] * 6,
        *[None] * 6,
    ]
    [(*_, pieces)] = collect_packed_sequences(
        make_corpus(enumerate(texts)), shard_bytes=shard_bytes
    )
    assert [piece["doc_id"] for piece in pieces] == [0, 3, 1, 2, *range(4, 16)]


def test_packing_query_preserves_tokens_and_fills_sequences(spark):
    doc_ids, texts = zip(*stored_rows("documents"))
    token_ids = dict(zip(doc_ids, reference_token_ids(WORD_LEVEL, texts, 1)))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.retrieval_packing(spark, get_data_dir("sf0.001"))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert set(sorted(sequence_lengths.values())[1:]) == {2048}


@pytest.mark.parametrize(
    ("count", "stored_ids"), [(0, []), (4, [4]), (5, [8]), (9, [8, 1])]
)
def test_packs_corpus_with_only_null_texts(count, stored_ids):
    sequences = collect_packed_sequences(
        make_corpus((doc_id, None) for doc_id in range(count)), length=8
    )
    assert [len(row[2]) // TOKEN_DTYPE.itemsize for row in sequences] == stored_ids


def test_terms_and_hits_are_not_collected_to_driver(monkeypatch):
    documents_df = make_corpus(
        (doc_id, generate_text(doc_id, 200)) for doc_id in range(30)
    )
    collected = []
    original_collect = type(documents_df).collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(type(documents_df), "collect", collect_spy)
    assert collect_packed_sequences(
        documents_df, length=8192, shard_bytes=8000
    ) == collect_packed_sequences(documents_df, length=8192)
    assert max(len(repr(rows)) for rows in collected) < 4000


@pytest.mark.parametrize("at_once", [1, 500])
def test_batched_rare_term_scoring_matches_brute_force(monkeypatch, tmp_path, at_once):
    monkeypatch.setattr("tidemill.llm.bm25._MEETINGS", at_once)
    documents = [
        (doc_id, generate_text(doc_id, doc_id % 40, vocabulary=1000))
        for doc_id in range(300)
    ]
    work_dir = str(tmp_path)
    index, seed_index = (
        invert(pa.array([text for _, text in rows]))
        for rows in (documents, documents[:50])
    )
    bm25 = BM25(len(documents), index.lengths.sum())
    doc_frequencies = np.diff(index.bounds)
    files = [
        neighbours.write_columns(work_dir, values=values)
        for values in (index.terms, bm25.idf(doc_frequencies))
    ]
    shard = neighbours.Shard(
        neighbours.write_forward_index(work_dir, index),
        *files,
        np.arange(300, dtype=np.uint32),
    )
    seed_file = neighbours.write_columns(
        work_dir,
        terms=seed_index.terms.repeat(np.diff(seed_index.bounds)),
        askers=seed_index.rows,
    )
    unused_ids = np.arange(0, 300, 2)
    expected = np.zeros((50, 300))
    for seed_id, _, doc_id, score in brute_force_search(documents, documents[:50], 300):
        expected[seed_id, doc_id] = score

    hits = np.hstack(
        list(
            neighbours._hits(
                shard, unused_ids, neighbours._read_seeds([seed_file], 50), bm25
            )
        )
    )
    np.testing.assert_allclose(
        (hits >> 32).astype(np.int32).view(np.float32),
        expected[:, unused_ids],
        atol=1e-6,
    )
    assert (~hits.astype(np.uint32) == unused_ids).all()
