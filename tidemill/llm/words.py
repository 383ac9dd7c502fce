"""Vectorized word tokenization of a task's texts, processed in chunks of a few megabytes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidemill.llm.ragged import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    parent_indices,
    iter_batch_slices,
)

CHUNK_BYTES = 2 * 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_IS_WORD_BYTE = bytes(code not in _SEPARATORS for code in range(256))
_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` bytes without splitting a text. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for batch_slice in iter_batch_slices(lengths_to_bounds(sizes + 1), chunk_bytes):
        chunk = texts[batch_slice].fill_null("").cast(pa.string())
        yield chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    ).view(np.int64)


class Words:
    """A tokenized chunk of texts. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    ``codes`` holds each word's index in the chunk's ``vocabulary``, and ``bounds`` delimits the words of each text.
    ``data`` holds the original bytes, with a line feed after each text; ``starts``, ``ends`` and ``text_bounds`` are
    byte offsets into it.
    """

    def __init__(self, texts: pa.Array):
        raw, self.text_bounds = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self.data = np.frombuffer(raw, np.uint8)
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(raw.translate(_IS_WORD_BYTE), bool), prepend=False)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(word_boundaries, self.text_bounds) // 2
        word_bytes = np.frombuffer(raw.translate(_LOWER_CASE, _SEPARATORS), np.uint8)
        encoded = to_binary_array(
            word_bytes, lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of words selected by ``mask``, as [start, end) code point offsets in the original."""
        word_indices = np.flatnonzero(mask)
        text_ids = np.searchsorted(self.bounds, word_indices, "right") - 1
        is_start = np.diff(word_indices + text_ids, prepend=-2) > 1
        first = word_indices[is_start]
        last = word_indices[np.roll(is_start, -1)]
        text_ids = text_ids[is_start]
        starts, ends = self._in_code_points(
            np.stack([self.starts[first], self.ends[last]]), text_ids
        )
        return to_list_array(
            to_struct_array(start=starts, end=ends),
            np.searchsorted(text_ids, np.arange(len(self.bounds))),
        )

    def within(self, spans: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the words that start inside one of their text's ``spans``.

        Spans may overlap, and a null list is treated as empty.
        """
        starts = self._in_code_points(self.starts, parent_indices(self.bounds))
        mask = np.zeros(len(self.codes), bool)
        for first, last, text_spans in zip(
            self.bounds, self.bounds[1:], spans.to_pylist()
        ):
            for span in text_spans or ():
                mask[
                    slice(
                        *first
                        + np.searchsorted(
                            starts[first:last], [span["start"], span["end"]]
                        )
                    )
                ] = True
        return mask

    def _in_code_points(self, offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[text_ids]
        return (
            offsets
            - text_starts
            - (
                continuations.searchsorted(offsets)
                - continuations.searchsorted(text_starts)
            )
        )


def apply_words_udf(
    func: Callable[..., pa.Array], data_type: str, *extra_cols: str
) -> Column:
    """Apply ``func`` chunk by chunk in an Arrow UDF, passing it the tokenized ``text`` column and ``extra_cols``."""

    @arrow_udf(data_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in chunk_texts(columns[0]):
            results.append(
                func(
                    Words(chunk),
                    *[column.slice(offset, len(chunk)) for column in columns[1:]],
                )
            )
            offset += len(chunk)
        return pa.concat_arrays(results)

    return process_batch("text", *extra_cols)
