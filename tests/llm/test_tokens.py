"""Test token IDs against the reference tokenizer and check that token files round-trip exactly."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    stored_rows,
)
from tests.support import get_data_dir, collect_rows
from tidemill.llm import queries
from tidemill.llm.bit_packing import (
    TokenFile,
    min_bit_width,
    serialize_token_file,
    pack_bits,
    unpack_bits,
)
from tidemill.llm.token_files import TokenStore, read_token_store, write_token_store
from tidemill.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def reference_token_ids(tokenizer_name: str, texts, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, TOKEN_DTYPE).tobytes())


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@pytest.mark.parametrize("memory", [50, 10**6])
def test_cached_encoding_matches_full_text_tokenization(name, memory):
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r.,;:!?'-19aZéΣİß😀\x00\x1f\x85\xa0́ 　",
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(tokenizer_path(name)).read_text(), end_id=7, memory=memory)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1000)
        ] + [None, " ", ""]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(name, texts, 7)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str(), end_id=0).encode(
        pa.array(["One, two.\nThree"])
    )
    assert (
        ids[:-1].tolist()
        == tokenizer.encode("One, two.\nThree", add_special_tokens=False).ids
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1
    ).astype(TOKEN_DTYPE)
    packed = pack_bits(ids, bits)
    assert packed == sum(
        int(value) << bits * i for i, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [
        min_bit_width(vocab_size) for vocab_size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], TOKEN_DTYPE), 3)


def test_token_file_reads_by_block_and_detects_corruption():
    ids = np.arange(100, dtype=TOKEN_DTYPE)
    content = bytearray(
        b"".join(
            serialize_token_file(
                pa.array([5, None]), ids, np.array([0, 30, 100]), 7, 16
            )
        )
    )
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.doc_ids.to_pylist() == [5, None] and token_file.document(
        1
    ).tolist() == list(range(30, 100))
    for stop in range(101):
        assert token_file.tokens(0, stop).tolist() == list(range(stop)) and not len(
            token_file.tokens(stop, stop)
        )

    content[-1] ^= 1
    assert token_file.tokens(15, 96).tolist() == list(range(15, 96))
    with pytest.raises(OSError, match="block 6"):
        token_file.tokens(90, 97)


def test_multi_file_store_round_trips_edge_case_rows(spark, tmp_path):
    documents = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60, 0, -1)
    ] + make_edge_case_documents()
    store_dir = str(tmp_path / "a store")
    tokenizer_file = tokenizer_path(BYTE_LEVEL)
    write_token_store(
        make_corpus(documents),
        store_dir,
        tokenizer_file,
        end_id=0,
        file_text_bytes=1500,
        block_tokens=64,
    )
    # Simulate a partial file left by a task that failed mid-write.
    Path(store_dir, "tokens", "000000-00000-lost.bin").write_bytes(b"half")

    rows = sorted(
        collect_rows(read_token_store(spark, store_dir)), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, contents = zip(*rows)
    ids = [np.frombuffer(content, TOKEN_DTYPE).tolist() for content in contents]
    input_doc_ids, texts = zip(*documents)
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        zip(input_doc_ids, reference_token_ids(BYTE_LEVEL, texts, 0))
    )
    assert list(doc_ids) == sorted(
        input_doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert (
        list(starts) == [0, *accumulate(lengths[:-1])]
        and len(list(Path(store_dir).glob("tokens/*"))) > 8
    )

    store = TokenStore(store_dir)
    token_stream = sum(ids, [])
    for start, stop in [
        (0, 0),
        (0, len(token_stream)),
        (700, 2900),
        (len(token_stream) - 1, len(store)),
    ]:
        assert store.tokens(start, stop).tolist() == token_stream[start:stop]
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(documents), store_dir, tokenizer_file, end_id=0)


def test_token_store_query_matches_reference_tokenizer(spark):
    doc_ids, texts = zip(*sorted(stored_rows("documents")))
    ids = reference_token_ids(BYTE_LEVEL, texts, 0)
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(checksum, ids),
        )
    )
    assert (
        sorted(collect_rows(queries.token_store(spark, get_data_dir("sf0.001"))))
        == expected
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_token_store(
        make_corpus([]), str(tmp_path), tokenizer_path(BYTE_LEVEL), end_id=0
    )
    assert (
        collect_rows(read_token_store(spark, str(tmp_path))) == []
        and len(TokenStore(str(tmp_path))) == 0
    )
