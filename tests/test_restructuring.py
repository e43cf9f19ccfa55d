"""Tests for schema evolution: adding and widening columns of a table with existing rows and archives."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from tests.support import DAILY_BOUNDARIES, NOW, POLICY, bag, day, get_file_mtimes
from tideline import (
    DeclaredColumn,
    KeyedTable,
    alter_columns,
    append,
    compact_partitions,
    load_raw,
    store_family,
)
from tideline.errors import InvalidSetup, SchemaMismatch
from tideline.jobs.schedule import maintain_stored
from tideline.operators.archiving import read_full_history, restore_archives
from tideline.operators.switching import create_staging
from tideline.session import create_small_df
from tideline.sources.archive import ARCHIVE_NAME

OLD_SCHEMA = "id int, at timestamp_ntz, amount decimal(5,2)"
ROWS = [
    (1, day(2), Decimal("-999.99")),
    (2, day(6), None),
    (3, day(9), Decimal("0.01")),
]
ADDED_COLUMNS = [
    DeclaredColumn("channel", StringType(), default="concat('it', chr(39), 's größe')"),
    DeclaredColumn("state", BinaryType()),
]


@pytest.fixture
def family(spark, warehouse):
    table = KeyedTable("bets", create_small_df(spark, ROWS, OLD_SCHEMA), "at")
    return store_family(warehouse.family_path("db", "pf"), DAILY_BOUNDARIES, [table])


def test_reads_full_history_with_new_schema_without_rewriting_files(
    spark, warehouse, family
):
    policy = replace(POLICY, archive=True)
    archive = warehouse.archive("db", "pf")
    maintain_stored(warehouse, policy, NOW, dry_run=False)
    create_staging(family, "bets")
    mtimes_before = get_file_mtimes(warehouse.root)
    alter_columns(
        family, "bets", ADDED_COLUMNS, {"id": LongType(), "amount": DecimalType(24, 4)}
    )
    assert get_file_mtimes(warehouse.root) == mtimes_before
    assert (
        family.layout().table("bets_Empty").schema
        == family.layout().table("bets").schema
    )

    new_rows = [(2**40, day(n), Decimal("1e19"), None, b"\0") for n in (6, 9)]
    append(
        family,
        "bets",
        create_small_df(spark, new_rows, family.layout().table("bets").schema),
    )
    with pytest.raises(SchemaMismatch):
        append(family, "bets", create_small_df(spark, ROWS[2:], OLD_SCHEMA))
    load_raw(family, "bets", create_small_df(spark, ROWS[2:], OLD_SCHEMA))
    compact_partitions(family, "bets", family.layout().reloaded("bets")[-1:])
    maintain_stored(warehouse, policy, day(13), dry_run=False)

    expected = bag(
        [*new_rows, *((*row, "it's größe", None) for row in ROWS + ROWS[2:])]
    )
    history_df = read_full_history(family.snapshot(), "bets", archive).drop(
        ARCHIVE_NAME
    )
    assert bag(history_df) == expected
    assert [
        history_df.filter(predicate).count()
        for predicate in ("channel LIKE 'it%'", "channel IS NULL", "id < 3")
    ] == [4, 2, 2]
    assert [
        len(spark.read.parquet(archive.folder.uri_of(name)).columns)
        for name in archive.names()
    ] == [3, 5]
    restore_archives(family, "bets", archive)
    assert bag(family.read("bets")) == expected


def test_nondeterministic_default_is_evaluated_once_for_existing_rows(family):
    alter_columns(
        family,
        "bets",
        [DeclaredColumn("lot", DoubleType(), default="unix_micros(now()) / 7D")],
    )
    assert (
        len(
            {row.lot for _ in range(2) for row in family.read("bets").collect()}
            - {None}
        )
        == 1
    )


def test_rejects_unsafe_schema_changes_atomically(family):
    layout_before = family.layout()
    for change in [
        {"add": [DeclaredColumn("channel", StringType(), required=True)]},
        {"add": [DeclaredColumn("twice", LongType(), computed="2 * id")]},
        {"add": [DeclaredColumn("ID", IntegerType())]},
        {"add": ADDED_COLUMNS, "widen": {"amount": DecimalType(5, 3)}},
        {"widen": {"id": StringType()}},
        {"widen": {"missing": LongType()}},
    ]:
        with pytest.raises(InvalidSetup):
            alter_columns(family, "bets", **change)
    assert family.layout() == layout_before
