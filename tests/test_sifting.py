"""Tests for Bloom filter pre-filtering, which reduces the number of shuffled rows."""

import pytest

from tests.support import bag, make_bets_df, day, count_shuffled_rows, store_test_family
from tideline import append, declare_unique_key
from tideline.operators import sifting
from tideline.operators.switching import create_staging, switch_in

STORED_ROW_COUNT = 20_000


def make_large_bets_df(spark):
    return spark.range(STORED_ROW_COUNT).selectExpr(
        "id", "timestamp_ntz'2024-01-02' AS at", "'stored' AS note"
    )


@pytest.mark.parametrize(
    "word_bits, most", [(sifting.WORD_BITS, 1010), (1, 5000)], ids=["roomy", "full"]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, word_bits, most):
    monkeypatch.setattr(sifting, "WORD_BITS", word_bits)
    probe_df = spark.range(5000).selectExpr(
        "nullif(id, 0) AS `a.b`", "IF(id % 2 = 0, NULL, 'x') AS c"
    )
    build_df = probe_df.filter("coalesce(`a.b`, 0) % 5 = 0")
    candidates, non_matches = map(
        bag, sifting.split_by_bloom_filter(probe_df, build_df, ["a.b", "c"])
    )
    assert (
        candidates + non_matches == bag(probe_df)
        and bag(build_df) <= candidates
        and candidates.total() <= most
    )


def test_bloom_filter_matches_equal_keys_with_different_type_or_case(spark):
    probe_df = spark.sql("SELECT 1 AS n, 'a' COLLATE UTF8_LCASE AS name")
    build_df = spark.sql("SELECT 1L AS n, 'A' COLLATE UTF8_LCASE AS name")
    assert (
        sifting.split_by_bloom_filter(
            probe_df, build_df, ["n", "name"]
        ).suspects.count()
        == 1
    )


@pytest.mark.parametrize("ignore_duplicates", [True, False])
def test_switch_shuffles_keys_once_and_small_append_avoids_shuffling_stored_keys(
    spark, warehouse, ignore_duplicates
):
    family = store_test_family(warehouse, {"bets": []})
    append(family, create_staging(family, "bets"), make_large_bets_df(spark))
    declare_unique_key(family, "bets", ["id", "at"], ignore_duplicates)
    assert (
        STORED_ROW_COUNT
        <= count_shuffled_rows(spark, lambda: switch_in(family, "bets"))
        < STORED_ROW_COUNT + 100
    )
    assert (
        count_shuffled_rows(
            spark,
            lambda: append(family, "bets", make_bets_df(spark, [(-1, day(2), "new")])),
        )
        < 100
    )
    assert family.read("bets").count() == STORED_ROW_COUNT + 1
