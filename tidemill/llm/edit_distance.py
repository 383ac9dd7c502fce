"""Bounded Levenshtein distance as a column expression, using a banded bit-parallel algorithm (Hyyrö 2003)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bitwise_not,
    call_function,
    get,
    getbit,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tidemill.functions.columns import add_up
from tidemill.llm.corpus import bind

MAX_LIMIT = 30


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, or null if it exceeds ``limit``.

    The common prefix and suffix are stripped first, as they never affect the distance.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"the band fits a 64-bit word only for limits from 0 to {MAX_LIMIT}"
        )
    min_len = least(F.length(left), F.length(right))

    def compute_trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        left_chars, right_chars = (
            characters(
                substr(side, prefix_len + 1, F.length(side) - prefix_len - suffix_len)
            )
            for side in (left, right)
        )
        return bind(
            array(left_chars, right_chars),
            lambda sides: _banded_edit_distance(sides[0], sides[1], limit),
        )

    def compute_distance_after_prefix(prefix_len: Column) -> Column:
        return bind(
            _common_affix_length(F.right, left, right, min_len - prefix_len),
            lambda suffix_len: compute_trimmed_distance(prefix_len, suffix_len),
        )

    distance = bind(
        _common_affix_length(F.left, left, right, min_len),
        compute_distance_after_prefix,
    )
    return when(F.abs(F.length(left) - F.length(right)) <= limit, distance)


def characters(text: Column) -> Column:
    """Split a string into an array with one string per code point."""
    return array_remove(split(text, ""), "")


def _common_affix_length(
    affix_fn, left: Column, right: Column, max_len: Column
) -> Column:
    """Find the length of the common prefix or suffix of two strings, up to ``max_len``, by binary search."""

    def binary_search(max_len: Column) -> Column:
        def try_extend(acc: Column, exponent: Column) -> Column:
            length = acc + call_function("shiftleft", lit(1), exponent)
            return when(
                (length <= max_len)
                & (affix_fn(left, length) == affix_fn(right, length)),
                length,
            ).otherwise(acc)

        return aggregate(
            sequence(F.length(F.bin(max_len)) - 1, lit(0)), lit(0), try_extend
        )

    return bind(max_len, binary_search)


def _banded_edit_distance(
    left_chars: Column, right_chars: Column, limit: int
) -> Column:
    """Return the edit distance between two arrays, or null above ``limit``. Sizes must differ by at most ``limit``.

    In column j of the distance matrix, bit k represents row j - limit + k. The state holds bit vectors of the positive
    and negative vertical deltas, and the distance on the diagonal that ends in the last cell. That distance never
    decreases, so the remaining steps are no-ops once it exceeds the limit.
    """
    band_width = 2 * limit + 1
    band_mask = (1 << band_width) - 1
    padding_mask = (1 << limit) - 1
    length_diff = size(left_chars) - size(right_chars)

    def make_state(
        vert_pos: Column | int, vert_neg: Column | int, distance: Column
    ) -> Column:
        vert_pos, vert_neg = (
            lit(bits).cast("long").bitwiseAND(band_mask)
            for bits in (vert_pos, vert_neg)
        )
        return struct(
            vert_pos.alias("rises"), vert_neg.alias("falls"), distance.alias("distance")
        )

    def process_column(state: Column, j: Column) -> Column:
        vert_pos = state["rises"]
        vert_neg = state["falls"]
        distance = state["distance"]

        def compute_diag_zero(matches: Column) -> Column:
            return (
                (matches.bitwiseAND(vert_pos) + vert_pos)
                .bitwiseXOR(vert_pos)
                .bitwiseOR(matches)
                .bitwiseOR(vert_neg)
            )

        def advance_state(diag_zero: Column) -> Column:
            horiz_pos = vert_neg.bitwiseOR(bitwise_not(diag_zero.bitwiseOR(vert_pos)))
            shifted_diag_zero = shiftright(diag_zero.bitwiseAND(band_mask), 1)
            return make_state(
                diag_zero.bitwiseAND(vert_pos).bitwiseOR(
                    bitwise_not(shifted_diag_zero.bitwiseOR(horiz_pos))
                ),
                shifted_diag_zero.bitwiseAND(horiz_pos),
                distance + 1 - getbit(diag_zero, length_diff + limit),
            )

        matches = add_up(
            when(
                get(left_chars, j + (bit - limit)) == get(right_chars, j), 1 << bit
            ).otherwise(0)
            for bit in range(band_width)
        )
        return when(distance > limit, state).otherwise(
            bind(bind(matches, compute_diag_zero), advance_state)
        )

    return aggregate(
        transform(right_chars, lambda _, j: j),
        make_state(band_mask - padding_mask, padding_mask, F.abs(length_diff)),
        process_column,
        lambda state: when(state["distance"] <= limit, state["distance"]),
    )
