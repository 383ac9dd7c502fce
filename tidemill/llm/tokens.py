"""Encode text using a ``tokenizers`` file, with a per-worker cache to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemill.llm.corpus import cache_per_worker
from tidemill.llm.ragged import to_binary_array, lengths_to_bounds, concat_ranges
from tidemill.llm.words import get_bytes_and_offsets, chunk_texts

TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 9 * 2**20
_SPACE, _STOP = 1, 2
_BOUNDARY_CLASSES = bytes(
    _SPACE if code in b" \n" else _STOP if code in b".,;:!?" else 0
    for code in range(256)
)
# Synthetic text covering every kind of split point, plus patterns that tokenizers may merge across those points.
_PROBE_TEXT = (
    "It's a test.\nOf the  cuts,\n\n  e.g. x.com; (a)\n1 2:no!  Été ́? in the end. \n"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for the current worker's cached encoder. Only the driver needs the tokenizer file."""
    return cache_per_worker(spark, Encoder, Path(path).read_text("utf-8"), end_id)


class Encoder:
    """Caching encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, then ``end_id``.

    Texts are split into pieces at word boundaries where the tokenizer would also split, and the ids of up to ``memory``
    pieces are cached. If splitting changes the encoding of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int, memory: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.vocabulary_size = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self._memory = memory
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, TOKEN_DTYPE)
        self._bounds = np.zeros(1, np.int64)
        self._cuts_after, self._spellings = _build_split_table(), _build_char_mapping(
            self._tokenizer
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() != expected_ids:
            self._cuts_after[:], self._spellings, self._memory = 0, {}, 0

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, returning the concatenated token ids and the offsets delimiting each text."""
        ids, lengths = zip(*map(self._encode_chunk, chunk_texts(texts, _CHUNK_BYTES)))
        return np.concatenate(ids), lengths_to_bounds(np.concatenate(lengths))

    def _encode_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, piece_bounds = self._cut(texts)
        cache_indices = self._look_up(pieces)
        lengths = np.diff(self._bounds)[cache_indices]
        ids = self._ids[concat_ranges(self._bounds[cache_indices], lengths)]
        bounds = lengths_to_bounds(lengths)[piece_bounds]
        self._forget()
        return np.insert(ids, bounds[1:], self.end_id), np.diff(bounds) + 1

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        raw, text_bounds = get_bytes_and_offsets(texts)
        boundary_classes = np.frombuffer(raw.translate(_BOUNDARY_CLASSES), np.uint8)
        candidates = np.flatnonzero(boundary_classes != 0)
        preceding_bytes = np.ndarray(len(raw), ">u2", b"  " + raw, strides=1)[
            candidates
        ]
        is_split = np.zeros(len(raw) + 1, bool)
        is_split[candidates] = (
            self._cuts_after[preceding_bytes] & boundary_classes[candidates]
        )
        is_split[text_bounds] = True
        split_offsets = np.flatnonzero(is_split)
        return to_binary_array(
            np.frombuffer(raw, np.uint8), split_offsets
        ), np.searchsorted(split_offsets, text_bounds)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, tokenizing and caching any misses."""
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = encoded.dictionary
        ids, lengths = array("I"), []
        fast_path_chars = set(map(chr, self._spellings)) - {" "}
        tokenize_word = self._tokenizer.model.tokenize
        char_mapping = self._spellings
        for piece in self._pieces[n_cached:].to_numpy(zero_copy_only=False):
            piece = piece.decode(errors="replace")
            if (letters := piece.removeprefix(" ")) and fast_path_chars.issuperset(
                letters
            ):
                piece_ids = [
                    token.id for token in tokenize_word(piece.translate(char_mapping))
                ]
            else:
                piece_ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            ids.extend(piece_ids)
            lengths.append(len(piece_ids))
        self._ids = np.append(self._ids, np.frombuffer(ids, TOKEN_DTYPE))
        self._bounds = np.append(
            self._bounds, self._bounds[-1] + np.cumsum(lengths, dtype=np.int64)
        )
        return encoded.indices.to_numpy()[n_cached:]

    def _forget(self) -> None:
        """Trim the cache to its piece and token limits, keeping the oldest entries since common pieces appear early."""
        n_retained = min(
            self._memory,
            int(np.searchsorted(self._bounds, 8 * self._memory, "right")) - 1,
        )
        self._pieces, self._bounds = (
            self._pieces[:n_retained],
            self._bounds[: n_retained + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the boundary classes that may start a piece, keyed by the two preceding bytes.

    A space or newline may start a piece after any non-whitespace character, and punctuation after an ASCII letter.
    """
    table = np.full((256, 256), _SPACE, np.uint8)
    table[:, list(string.ascii_letters.encode())] |= _STOP
    for space in (chr(code).encode() for code in range(0x3001) if chr(code).isspace()):
        table[space[-2] if len(space) > 1 else slice(None), space[-1]] = 0
    return table.ravel()


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each non-splitting Latin, Greek or Cyrillic letter to its pre-tokenized form.

    Words made of these characters can be passed directly to the tokenizer's model, which is several times faster than
    the normalization and pre-tokenization steps.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_added_words = any(token.content.strip().isalpha() for token in added_tokens)
    if (
        tokenizer.pre_tokenizer is None
        or len(pre_tokenize(" a")) > 1
        or has_added_words
    ):
        return {}
    probes = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in range(0x500)
        if chr(code).isalpha()
    }
    letter_mapping = {
        code: words[0][1:-1] for code, words in probes.items() if len(words) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **letter_mapping}
