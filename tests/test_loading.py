"""Tests for load metrics, idempotent loads and deduplication by unique key."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tests.support import (
    DAILY_BOUNDARIES,
    bag,
    make_bets_df,
    day,
    get_file_mtimes,
    store_test_family,
)
from tideline import Family, append, declare_layout, declare_unique_key, load_raw
from tideline.errors import ConcurrentChange, ConstraintViolated, InvalidSetup
from tideline.operators.conform import DeclaredColumn, declared_schema
from tideline.operators.switching import create_staging, switch_in
from tideline.session import create_small_df
from tideline.sources.change import changing
from tideline.sources.layout import Table
from tideline.sources.load_ids import MAX_UNCOMPACTED_IDS, record_load

KEY = ["id", "at"]

# Each key appears three times, including keys with a null timestamp.
# The row with the lowest note is neither first nor last in input order.
TRIPLICATE_ROWS = [
    (key, key % 3 and day(key % 3) or None, note)
    for note in "bac"
    for key in range(200)
]


def take(family, load_id):
    with changing(family) as change:
        return record_load(change, "bets", load_id)


def test_replayed_load_adds_no_rows_regardless_of_age(spark, warehouse):
    family = store_test_family(warehouse, {"bets": []})
    df = make_bets_df(spark, [(1, day(9), "")])
    edge_case_ids = ["monday", "feed-", "feed-0", "feed-00", "feed-07", "", "7", "a\n1"]
    assert append(family, "bets", df, load_id="feed-1").rows == 1
    assert all(take(family, load_id) for load_id in edge_case_ids)
    numbers = [number for number in range(2, 1300) if number != 500]
    random.Random(1).shuffle(numbers)
    assert all(take(family, f"feed-{number}") for number in numbers)

    assert (
        append(family, "bets", df, load_id="feed-1").rows == 0
        and family.read("bets").count() == 1
    )
    assert not any(
        take(family, load_id)
        for load_id in [*edge_case_ids, *(f"feed-{number}" for number in numbers)]
    )
    assert (
        take(family, "feed-500")
        and len(str(family.layout().marks)) < 50 * MAX_UNCOMPACTED_IDS
    )


def test_load_fails_if_its_id_is_concurrently_recorded_and_compacted(warehouse):
    family = store_test_family(warehouse, {"bets": []})
    with pytest.raises(ConcurrentChange), changing(family) as pending_change:
        assert record_load(pending_change, "bets", "0")
        assert all(
            take(family, str(number)) for number in range(MAX_UNCOMPACTED_IDS + 1)
        )


@pytest.mark.parametrize(
    "order", [(), ("note",)], ids=["unsorted", "sorted after sampling"]
)
def test_load_reports_row_counts_without_count_action(spark, tmp_path, order):
    columns = [
        DeclaredColumn("id", LongType(), identity=True),
        DeclaredColumn("at", TimestampNTZType()),
        DeclaredColumn("note", StringType()),
    ]
    family = Family.create(
        spark,
        str(tmp_path),
        DAILY_BOUNDARIES,
        [Table("bets", declared_schema(columns), "at")],
    )
    declare_layout(family, "bets", order)
    records = [(str(day(number % 9)), str(number)) for number in range(50)] + [
        ("soon", "")
    ] * 3
    raw_df = create_small_df(spark, records, "at string, note string")
    with patch.object(type(raw_df), "count", side_effect=AssertionError):
        assert load_raw(family, "bets", raw_df, ["note"])[1:] == (50, 3)
        assert load_raw(family, "bets", raw_df.filter("false"), ["note"]) == ([], 0, 0)
    assert family.layout().marks["identity/bets"] == family.read("bets").count() == 50


@pytest.mark.parametrize("load", [append, load_raw])
@pytest.mark.parametrize(
    "first_by, winner",
    [(["note"], "a"), ([], "b")],
    ids=["declared order", "as offered"],
)
def test_deduplication_keeps_first_row_per_new_key(
    spark, warehouse, load, first_by, winner
):
    family = store_test_family(warehouse, {"bets": [(0, None, "stored")]})
    declare_unique_key(family, "bets", KEY, ignore_duplicates=True, first_by=first_by)
    assert (
        load(
            Family(spark, family.path), "bets", make_bets_df(spark, TRIPLICATE_ROWS)
        ).rows
        == 199
    )
    assert load(family, "bets", make_bets_df(spark, TRIPLICATE_ROWS)).rows == 0
    assert bag(family.read("bets")) == bag(
        [
            (0, None, "stored"),
            *(row for row in TRIPLICATE_ROWS if row[0] and row[2] == winner),
        ]
    )


def test_switch_in_deduplicates_and_rewrites_only_partitions_with_duplicates(
    spark, warehouse
):
    family = store_test_family(warehouse, {"bets": []})
    unique_row = (900, day(9), "alone")
    append(
        family,
        create_staging(family, "bets"),
        make_bets_df(spark, [*TRIPLICATE_ROWS, unique_row]),
    )
    unchanged_folders = family.layout().folders("bets_Empty", [10])
    declare_unique_key(family, "bets", KEY, ignore_duplicates=True, first_by=["note"])
    assert switch_in(family, "bets").moved == [1, 2, 3, 10]
    assert bag(family.read("bets")) == bag(
        [unique_row, *(row for row in TRIPLICATE_ROWS if row[2] == "a")]
    )
    assert (
        family.layout().folders("bets", [10]),
        family.layout().folders("bets_Empty"),
    ) == (unchanged_folders, [])


def test_existing_and_new_staging_tables_inherit_unique_key(spark, warehouse):
    family = store_test_family(warehouse, {"bets": [], "visits": []})
    create_staging(family, "bets")
    for table in ("bets", "visits"):
        declare_unique_key(family, table, KEY)
    for staging_table in ("bets_Empty", create_staging(family, "visits")):
        with pytest.raises(ConstraintViolated):
            append(family, staging_table, make_bets_df(spark, TRIPLICATE_ROWS))
    assert not get_file_mtimes(family.path)
    with pytest.raises(InvalidSetup, match="arrived"):
        declare_unique_key(family, "bets", KEY, first_by=["arrived"])
