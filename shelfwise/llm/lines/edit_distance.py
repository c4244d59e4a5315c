"""Spark SQL expressions for edit distance over code points, bounded by a small limit."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import let

MAX_EDITS = 30


def within_edit_distance(
    left: Column, right: Column, limit: int, allowed_edits: Column | None = None
) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``limit``.

    ``allowed_edits`` optionally sets a tighter limit per row.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"the limit must be between 0 and {MAX_EDITS}")
    allowed_edits = F.lit(limit) if allowed_edits is None else allowed_edits

    def strip_prefix_and_reverse(prefix_length: Column) -> Column:
        remainders = F.array(
            F.substr(left, prefix_length + 1), F.substr(right, prefix_length + 1)
        )
        return F.transform(remainders, lambda text: F.reverse(text))

    # Stripping the common prefix and suffix does not change the edit distance.
    trimmed_chars = let(
        let(_common_prefix_length(left, right), strip_prefix_and_reverse),
        lambda remainders: let(
            _common_prefix_length(remainders[0], remainders[1]),
            lambda suffix_length: F.transform(
                remainders,
                lambda text: _split_characters(F.substr(text, suffix_length + 1)),
            ),
        ),
    )
    is_within_limit = let(
        trimmed_chars,
        lambda pair: _banded_distance(pair[0], pair[1], limit) <= allowed_edits,
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= allowed_edits, is_within_limit
    ).otherwise(False)


def tally(text: Column) -> Column:
    """Count 32 character classes, modulo 4 in Gray code. An edit flips at most two bits."""

    def get_class_bit(character: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.ascii(character) % 32
        )

    def increment_count(counts: Column, bit: Column) -> Column:
        return counts.bitwiseXOR(bit.bitwiseOR(F.shiftleft(counts.bitwiseAND(bit), 32)))

    return F.aggregate(
        F.transform(_split_characters(text), get_class_bit),
        F.lit(0).cast("long"),
        increment_count,
        lambda counts: counts.bitwiseXOR(F.shiftrightunsigned(counts, 32)),
    )


def passes_char_count_filter(
    left: Column, right: Column, limit: Column | int
) -> Column:
    return F.bit_count(left.bitwiseXOR(right)) <= 2 * limit


def _split_characters(text: Column) -> Column:
    return F.when(text != "", F.split(text, "")).otherwise(F.array())


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix using binary search."""

    def make_search_step(min_length: Column) -> Callable[[Column, Column], Column]:
        def step(matched_length: Column, exponent: Column) -> Column:
            trial_length = matched_length + F.call_function(
                "shiftleft", F.lit(1), exponent
            )
            is_match = F.substr(left, F.lit(1), trial_length) == F.substr(
                right, F.lit(1), trial_length
            )
            return F.when(
                (trial_length <= min_length) & is_match, trial_length
            ).otherwise(matched_length)

        return step

    return let(
        F.least(F.length(left), F.length(right)),
        lambda min_length: F.aggregate(
            F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0)),
            F.lit(0),
            make_search_step(min_length),
        ),
    )


def _banded_distance(row_chars: Column, column_chars: Column, limit: int) -> Column:
    """Return the edit distance of two character arrays, or a value above ``limit`` if exceeded.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyro, 2003). Bit ``k`` represents the row
    ``k - limit`` positions below the main diagonal. The ``up`` and ``down`` fields hold the
    positive and negative vertical deltas (VP and VN). The score tracks the last cell's diagonal.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    above_diagonal_mask = (1 << limit) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def make_state(vp: Column, vn: Column, score: Column) -> Column:
        return F.struct(vp.alias("up"), vn.alias("down"), score.alias("score"))

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def step(state: Column, index: Column) -> Column:
        vp, vn = state["up"], state["down"]
        match_bits = (
            F.when(
                F.get(row_chars, index + (bit - limit)) == column_chars[index], 1 << bit
            ).otherwise(0)
            for bit in range(2 * limit + 1)
        )

        def compute_diagonal_zeros(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def advance_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            shifted_d0 = F.shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(vp).bitwiseOR(bitwise_nor(shifted_d0, hp)),
                shifted_d0.bitwiseAND(hp),
                state["score"] + 1 - F.getbit(d0, length_diff + limit),
            )

        d0 = let(
            reduce(Column.bitwiseOR, match_bits).cast("long"), compute_diagonal_zeros
        )
        return F.when(state["score"] > limit, state).otherwise(let(d0, advance_state))

    vp, vn = (
        F.lit(bits).cast("long")
        for bits in (band_mask - above_diagonal_mask, above_diagonal_mask)
    )
    indices = F.transform(column_chars, lambda _, index: index)
    return F.aggregate(indices, make_state(vp, vn, F.abs(length_diff)), step)["score"]
