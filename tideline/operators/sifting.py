"""Use a bounded-size Bloom filter to avoid shuffling rows whose join key has no match."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.names import quoted

# The filter is a table of at most 2 ** WORD_BITS 64-bit words, regardless of the number of keys.
WORD_BITS = 19

BITS_PER_KEY = 3


class BloomFilterSplit(NamedTuple):
    """Rows that may match (``suspects``) and rows that cannot (``cleared``). Rows with the same key stay together."""

    suspects: DataFrame
    cleared: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, on: Sequence[str]
) -> BloomFilterSplit:
    """Split ``rows`` by whether their key may occur in ``build_df``, without shuffling or reordering them.

    Null key values compare as equal. Beyond a few million keys the filter saturates and the false positive rate
    rises, but there are never false negatives.
    """

    def is_hash_compatible(name: str) -> bool:
        probe_type, build_type = (
            df.select(name).dtypes[0][1] for df in (rows, build_df)
        )
        return probe_type == build_type and "collate" not in probe_type

    key_hash = F.xxhash64(F.lit(0), *filter(is_hash_compatible, map(quoted, on)))
    word_index = F.shiftrightunsigned(key_hash, 64 - WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    key_mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(_bit_mask, bit_positions)
    )
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(key_mask) == key_mask
    return BloomFilterSplit(
        *(
            joined_df.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)
