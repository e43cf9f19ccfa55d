"""Postings for a set-similarity join, and the filters that prune candidate pairs using only their postings.

A posting represents one set in a token's posting list. It holds the set's ``id``, ``size`` and two bitmaps, plus
``rest``: an upper bound on its overlap with any set whose first shared token is this one.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.groups import skew_safe_join

SET_COLUMNS = ["id", "size", "bits", "more_bits"]
POSTING_COLUMNS = [*SET_COLUMNS, "rest"]

# One 64-bit bitmap is selective enough for smaller sets. Sets of at least this size get a second one.
LARGE_SET_SIZE = 64


def token_bitmaps(codes_col: str) -> dict[str, Column]:
    """Return the XOR bitmap columns: ``bits`` over all tokens and, for large sets, ``more_bits`` over about half."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def flip_bit(bitmap: Column, code: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", one, code.bitwiseAND(63).cast("int"))
        )

    half_codes = F.filter(codes_col, lambda code: code.bitwiseAND(64) == 0)
    more_bits = F.when(
        F.size(codes_col) >= LARGE_SET_SIZE, F.aggregate(half_codes, zero, flip_bit)
    ).otherwise(zero)
    return {"bits": F.aggregate(codes_col, zero, flip_bit), "more_bits": more_bits}


def max_missing_tokens(threshold: Fraction) -> Column:
    """Return the maximum number of a set's ``size`` tokens that can be missing from a matching set."""
    return F.expr(
        f"int(size * {threshold.denominator - threshold.numerator} div {threshold.denominator})"
    )


def meets_overlap_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap and combined size meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def passes_candidate_filters(
    threshold: Fraction, left_prefix: str = "", right_prefix: str = "other_"
) -> Column:
    """Check a pair of postings against the bitmap filter and the positional filter, which implies the length filter.

    The prefixes select each side's ``POSTING_COLUMNS``. Every bit that differs between two bitmaps implies a
    token that is in only one of the sets.
    """
    numerator, denominator = threshold.as_integer_ratio()
    total_size = F.col(f"{left_prefix}size") + F.col(f"{right_prefix}size")
    max_overlap = F.least(f"{left_prefix}rest", f"{right_prefix}rest")
    diff_bits, half_diff_bits = (
        F.col(left_prefix + name).bitwiseXOR(F.col(right_prefix + name))
        for name in ("bits", "more_bits")
    )

    def within_bound(distance: Column) -> Column:
        return distance * (numerator + denominator) <= total_size * (
            denominator - numerator
        )

    split_distance = F.bit_count(half_diff_bits) + F.bit_count(
        diff_bits.bitwiseXOR(half_diff_bits)
    )
    has_small_set = (
        F.least(f"{left_prefix}size", f"{right_prefix}size") < LARGE_SET_SIZE
    )
    return (
        within_bound(F.bit_count(diff_bits))
        & meets_overlap_threshold(max_overlap, total_size, threshold)
        & (has_small_set | within_bound(split_distance))
    )


def add_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in [*POSTING_COLUMNS, "place", "content"]}
    )


def join_earliest_posting(
    probes: DataFrame, postings: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each probe to the posting with the lowest ``place`` in its list: one pair, regardless of list length."""
    earliest = postings.groupBy(*join_keys).agg(
        F.min(F.struct("place", *POSTING_COLUMNS)).alias("head")
    )
    return skew_safe_join(
        probes, add_other_prefix(earliest.select(*join_keys, "head.*")), join_keys
    )
