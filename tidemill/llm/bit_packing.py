"""Token file format: fixed-width, bit-packed token IDs in checksummed, independently readable blocks.

All numbers are little-endian. The file layout is:

1. Header: the magic bytes ``TMTOKEN1``, followed by four 64-bit integers: bits per token, tokens per block, token
   count and document count.
2. Block index: the byte offset and CRC-32 of each block, plus a sentinel entry marking the end of the last block.
3. Document index: the ID, null-ID flag and end token offset of each document.
4. Data blocks: token i of a block starts at bit i * width, least significant bit first. Each group of eight tokens is
   byte-aligned.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemill.llm.ragged import lengths_to_bounds
from tidemill.llm.tokens import TOKEN_DTYPE

_MAGIC = b"TMTOKEN1"
_HEADER_FORMAT = "<8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("end", "<i8")])


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every token ID in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack IDs at a width of ``bits`` (at most 32), zero-padding to a multiple of eight IDs."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8).T.astype(np.uint64, order="C")
    )
    packed = np.zeros((bits, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(bits):
        packed[byte] |= (
            lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
        ).astype(np.uint8)
    return packed.T.tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Decode the output of ``pack_bits`` into IDs, including any padding."""
    packed = (
        np.frombuffer(data, np.uint8).reshape(-1, bits).T.astype(TOKEN_DTYPE, order="C")
    )
    lanes = np.zeros((8, packed.shape[1]), TOKEN_DTYPE)
    for lane, byte, shift in _iter_byte_overlaps(bits):
        lanes[lane] |= packed[byte] << shift if shift >= 0 else packed[byte] >> -shift
    lanes &= 2**bits - 1
    return lanes.T.ravel()


def _iter_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (lane, byte index, byte's bit offset within the ID) for every byte spanned by each of eight packed IDs."""
    for lane in range(8):
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8):
            yield lane, byte, 8 * byte - lane * bits


def serialize_token_file(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, bits: int, block_tokens: int
) -> list[bytes]:
    """Serialize documents into the sections of a token file. ``bounds`` holds the document offsets into ``ids``."""
    if block_tokens < 8 or block_tokens % 8:
        raise ValueError("block_tokens must be a positive multiple of 8")
    packed = pack_bits(ids, bits)
    block_bytes = block_tokens * bits // 8
    blocks = [
        packed[start : start + block_bytes]
        for start in range(0, len(packed), block_bytes)
    ]
    doc_index = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    doc_index["doc_id"], doc_index["unnamed"], doc_index["end"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        bounds[1:],
    )
    block_index = np.zeros(len(blocks) + 1, _BLOCK_DTYPE)
    block_index["offset"] = (
        _HEADER_BYTES
        + block_index.nbytes
        + doc_index.nbytes
        + lengths_to_bounds([len(block) for block in blocks])
    )
    block_index["crc32"][:-1] = [zlib.crc32(block) for block in blocks]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, bits, block_tokens, len(ids), len(doc_ids)
    )
    return [header, block_index.tobytes(), doc_index.tobytes(), packed]


class TokenFile:
    """Random-access reader for an open token file. ``bounds`` holds the token offsets of each of the ``doc_ids``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        header = source.read_at(_HEADER_BYTES, 0)
        magic, self.bits, self.block_tokens, self.n_tokens, n_documents = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        n_blocks = -(-self.n_tokens // self.block_tokens)
        self._blocks = np.frombuffer(
            source.read_at((n_blocks + 1) * _BLOCK_DTYPE.itemsize, _HEADER_BYTES),
            _BLOCK_DTYPE,
        )
        doc_index_bytes = source.read_at(
            n_documents * _DOCUMENT_DTYPE.itemsize, _HEADER_BYTES + self._blocks.nbytes
        )
        doc_index = np.frombuffer(doc_index_bytes, _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["unnamed"].copy()
        )
        self.bounds = np.concatenate([[0], doc_index["end"]])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading and verifying only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start} to {stop} is not within the file's {self.n_tokens} tokens"
            )
        first_block = start // self.block_tokens
        blocks = self._blocks[first_block : -(-stop // self.block_tokens) + 1]
        offsets = (blocks["offset"] - blocks["offset"][0]).tolist()
        data = self._source.read_at(offsets[-1], int(blocks["offset"][0]))
        for i, (begin, end) in enumerate(zip(offsets, offsets[1:])):
            if zlib.crc32(data[begin:end]) != blocks["crc32"][i]:
                raise OSError(f"block {first_block + i} of the token file is damaged")
        token_offset = first_block * self.block_tokens
        return unpack_bits(data, self.bits)[start - token_offset : stop - token_offset]

    def document(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at the zero-based ``index``."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])
