"""Vectorised text comparison within a task, treating an Arrow batch as one flat array of code points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tidemill.llm.ragged import to_binary_array, lengths_to_bounds, iter_batch_slices

_NUM_CHAR_CLASSES = 64
_RUN = 16
_CHARS_PER_BATCH = 2**20


def to_code_points(texts: pa.Array, padding: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, followed by ``padding`` zeros, and the text offsets."""
    joined = "".join([*texts.to_pylist(), "\0" * padding])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_bounds(
        pc.utf8_length(texts).to_numpy()
    )


def tallies(texts: pa.Array) -> pa.Array:
    """Return a character histogram for each text: one byte per character class, holding its count modulo 256."""
    counts = np.zeros((len(texts), _NUM_CHAR_CLASSES), np.uint8)
    for batch in iter_batch_slices(
        lengths_to_bounds(pc.binary_length(texts).to_numpy()), _CHARS_PER_BATCH // 8
    ):
        codes, bounds = to_code_points(texts[batch])
        bins = np.repeat(
            np.arange(0, counts[batch].size, _NUM_CHAR_CLASSES), np.diff(bounds)
        )
        bins += codes & (_NUM_CHAR_CLASSES - 1)
        counts[batch] = np.bincount(bins, minlength=counts[batch].size).reshape(
            -1, _NUM_CHAR_CLASSES
        )
    return to_binary_array(counts, np.arange(len(texts) + 1) * _NUM_CHAR_CLASSES)


def tally_gaps(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Return a lower bound on the L1 distance between paired ``tallies`` histograms. Each edit adds at most two."""
    left, right = (
        np.frombuffer(b"".join(side.to_pylist()), np.uint8) for side in (ones, others)
    )
    return pa.array(
        np.minimum(left - right, right - left)
        .reshape(-1, _NUM_CHAR_CLASSES)
        .sum(axis=1, dtype=np.int64)
    )


def within_edits(ones: pa.Array, others: pa.Array, limits: pa.Array) -> pa.Array:
    """Return whether the Levenshtein distance of each text pair is at most that pair's limit."""
    is_match = np.zeros(len(ones), bool)
    limits = limits.to_numpy()
    for batch in iter_batch_slices(
        lengths_to_bounds(pc.binary_length(ones).to_numpy()), _CHARS_PER_BATCH
    ):
        is_match[batch] = _ukkonen_within_limits(
            *to_code_points(pa.concat_arrays([ones[batch], others[batch]]), _RUN),
            limits[batch],
        )
    return pa.array(is_match)


def _ukkonen_within_limits(
    codes: np.ndarray, bounds: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check edit limits by tracking the furthest row on each diagonal after 0, 1, 2, ... edits (Ukkonen 1985)."""
    starts = bounds[:-1].reshape(2, -1, 1)
    lengths = np.diff(bounds).reshape(2, -1, 1)
    windows = sliding_window_view(codes, _RUN)
    length_diff = (lengths[1] - lengths[0])[:, 0]
    is_match, pairs, unreachable = (
        np.zeros(len(limits), bool),
        np.flatnonzero(np.abs(length_diff) <= limits),
        -(2**62),
    )
    frontier, edits = np.zeros((len(pairs), 1), np.int64), 0
    while len(pairs):
        diagonals = np.arange(-edits, edits + 1)
        ends = np.minimum(lengths[0, pairs], lengths[1, pairs] - diagonals)
        frontier = np.where(
            ends >= np.maximum(-diagonals, 0), np.minimum(frontier, ends), unreachable
        )
        cells = np.flatnonzero((frontier >= 0) & (frontier < ends))
        left, right = (
            (frontier + start).ravel()[cells]
            for start in (starts[0, pairs], starts[1, pairs] + diagonals)
        )
        can_extend = codes[left] == codes[right]
        while can_extend.any():
            cells, left, right = cells[can_extend], left[can_extend], right[can_extend]
            mismatches = windows[left] != windows[right]
            remaining = ends.flat[cells] - frontier.flat[cells]
            match_lengths = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), _RUN
            )
            frontier.flat[cells] += np.minimum(match_lengths, remaining)
            left = left + _RUN
            right = right + _RUN
            can_extend = (match_lengths == _RUN) & (remaining > _RUN)
        furthest_row = frontier[
            np.arange(len(pairs)), length_diff[pairs].clip(-edits, edits) + edits
        ]
        is_match[pairs] = (np.abs(length_diff[pairs]) <= edits) & (
            furthest_row == lengths[0, pairs, 0]
        )
        undecided = ~is_match[pairs] & (limits[pairs] > edits)
        padded = np.pad(
            frontier[undecided], ((0, 0), (2, 2)), constant_values=unreachable
        )
        frontier = np.maximum(
            np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
        )
        pairs, edits = pairs[undecided], edits + 1
    return is_match
