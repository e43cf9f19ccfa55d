"""Tests for truncating, switching, merging and splitting stored partitions."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    BETS_SCHEMA,
    DAILY_BOUNDARIES,
    EXPIRED_ROWS,
    RETAINED_ROWS,
    ROWS,
    bag,
    make_bets_df,
    day,
    get_file_mtimes,
    store_test_family,
)
from tideline import Boundaries, append
from tideline.errors import (
    ConstraintViolated,
    InvalidSetup,
    PartitionNotEmpty,
    SchemaMismatch,
)
from tideline.functions.periods import time_literal
from tideline.operators import reshaping
from tideline.operators.reshaping import (
    merge_boundaries,
    replace_boundaries,
    split_boundaries,
)
from tideline.operators.switching import (
    create_staging,
    switch_in,
    switch_out,
    truncate_partitions,
)
from tideline.sources.change import changing
from tideline.sources.layout import RANGE_START


def assert_rows_in_correct_partitions(family, rows_by_table=ROWS):
    snapshot = family.snapshot()
    for table, expected in rows_by_table.items():
        assert bag(snapshot.placed(table)) == bag(
            (*row, snapshot.boundaries.number_of(row[1])) for row in expected
        )


def test_truncate_deletes_only_files_of_target_partitions(warehouse):
    family = store_test_family(warehouse)
    mtimes_before = get_file_mtimes(family.path)
    assert truncate_partitions(family, [1, 2, 3, 4]) == {
        "bets": {1: 1, 2: 2, 4: 1},
        "visits": {3: 1, 4: 1},
    }
    mtimes_after = get_file_mtimes(family.path)
    assert (
        mtimes_after.items() < mtimes_before.items()
        and len(mtimes_before) - len(mtimes_after) == 5
    )
    assert family.layout().boundaries == DAILY_BOUNDARIES
    assert_rows_in_correct_partitions(family, RETAINED_ROWS)


def test_truncating_all_partitions_preserves_schema(warehouse):
    family = store_test_family(warehouse)
    truncate_partitions(family, DAILY_BOUNDARIES.numbers)
    assert (family.read("bets").schema, family.read("bets").count()) == (
        StructType.fromDDL(BETS_SCHEMA),
        0,
    )
    assert family.data.names() == []


def test_switch_out_and_in_restores_table_without_modifying_data_files(warehouse):
    family = store_test_family(warehouse)
    mtimes_before = get_file_mtimes(family.path)
    staging_table = switch_out(family, "bets", [1, 2, 3, 4], anew=True)
    assert_rows_in_correct_partitions(
        family, {"bets": RETAINED_ROWS["bets"], staging_table: EXPIRED_ROWS["bets"]}
    )
    assert family.layout().members == ["bets", "visits"]
    assert switch_in(family, "bets").moved == [1, 2, 4]
    assert_rows_in_correct_partitions(family, {**ROWS, staging_table: []})
    assert get_file_mtimes(family.path) == mtimes_before


def test_reused_staging_table_must_exist_with_matching_schema_and_is_truncated_first(
    warehouse,
):
    family = store_test_family(warehouse)
    with pytest.raises(InvalidSetup):
        switch_out(family, "bets", [1])
    switch_out(family, "bets", [1], anew=True)
    assert bag(family.read(switch_out(family, "bets", [2]))) == bag(ROWS["bets"][1:3])

    with changing(family) as change:
        drifted_schema = StructType.fromDDL(BETS_SCHEMA.replace("bigint", "int"))
        change.create_table(
            replace(change.base.layout.table("bets_Empty"), schema=drifted_schema)
        )
    for switch in (switch_out, switch_in):
        with pytest.raises(SchemaMismatch):
            switch(family, "bets", [4])


def test_switch_in_rejects_non_empty_target_partition(spark, warehouse):
    family = store_test_family(warehouse)
    staged_rows = [(20, day(9), "occupied"), (21, day(6), "free")]
    append(family, create_staging(family, "bets"), make_bets_df(spark, staged_rows))
    layout_before = family.layout()
    with pytest.raises(PartitionNotEmpty):
        switch_in(family, "bets")
    assert family.layout() == layout_before

    moved, rejected = switch_in(family, "bets", strict=False)
    assert (moved, list(rejected)) == ([7], [10])
    assert_rows_in_correct_partitions(
        family, {"bets": ROWS["bets"] + staged_rows[1:], "bets_Empty": staged_rows[:1]}
    )


def test_switch_in_rejects_rows_outside_partition_range(spark, warehouse):
    family = store_test_family(warehouse)
    staging_table = create_staging(family, "bets")
    with changing(family) as change:
        df = make_bets_df(spark, [(20, day(9), "")])
        change.add(
            staging_table,
            df,
            lambda routed_df: routed_df.withColumn(RANGE_START, time_literal(day(6))),
        )
    with pytest.raises(ConstraintViolated):
        switch_in(family, "bets")


def test_merging_and_splitting_empty_ranges_move_no_data(warehouse):
    family = store_test_family(warehouse)
    mtimes_before = get_file_mtimes(family.path)
    merge_boundaries(family, [day(1), day(2), day(3)])
    assert split_boundaries(family, [day(5, hours=12), day(9, hours=1), day(50)]) == 0
    assert len(family.layout().boundaries.values) == 12
    assert_rows_in_correct_partitions(family)
    assert get_file_mtimes(family.path) == mtimes_before


def test_split_rewrites_only_folders_with_rows_past_new_boundary(spark, warehouse):
    family = store_test_family(warehouse)
    staged_rows = [(20, day(30), "staged")]
    append(family, create_staging(family, "bets"), make_bets_df(spark, staged_rows))
    files_before = set(get_file_mtimes(family.path))
    assert split_boundaries(family, [day(14), day(15)]) == 2
    assert len(files_before - set(get_file_mtimes(family.path))) == 2
    assert_rows_in_correct_partitions(family, {**ROWS, "bets_Empty": staged_rows})

    layout_after_split = family.layout()
    split_boundaries(family, [day(14), day(15)])
    assert family.layout() == layout_after_split


def test_rows_appended_during_split_land_in_new_partitions(
    spark, warehouse, monkeypatch
):
    family = store_test_family(warehouse, {"bets": ROWS["bets"]})
    concurrent_rows = [(20, day(14), "just arrived")]
    original_rewrite = reshaping.rewrite

    def append_then_rewrite(*args):
        append(family, "bets", make_bets_df(spark, concurrent_rows))
        return original_rewrite(*args)

    monkeypatch.setattr(reshaping, "rewrite", append_then_rewrite)
    assert split_boundaries(family, [day(13), day(14)]) == 1
    assert_rows_in_correct_partitions(family, {"bets": ROWS["bets"] + concurrent_rows})
    assert not family.layout().announced


@pytest.mark.parametrize(
    "values", [[], [day(0), day(7), day(14)], [day(n, hours=12) for n in range(15)]]
)
def test_replace_boundaries_preserves_all_rows(warehouse, values):
    family = store_test_family(warehouse)
    for boundaries in (Boundaries(values), DAILY_BOUNDARIES):
        replace_boundaries(family, boundaries)
        assert family.layout().boundaries == boundaries
        assert_rows_in_correct_partitions(family)
