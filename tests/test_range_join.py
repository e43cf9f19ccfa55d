"""Tests for range joins against a boundary table and for purging a table shared by multiple families."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    bag,
    make_catalog,
    day,
    get_file_mtimes,
    get_executed_plan,
    make_input_table,
)
from tideline import Boundaries, KeyedTable, purge_shared_table
from tideline.errors import InvalidSetup, VerificationFailed
from tideline.jobs.registry import DEFAULT_POLICY
from tideline.operators.range_join import join_ranges
from tideline.session import setting, create_small_df
from tideline.sources.folders import Folder

TICK = timedelta(microseconds=1)

BOUNDARY_CASES = {
    "timestamp_ntz": {
        "hours and a placeholder": [
            *(day(69, hours=n) for n in range(60)),
            datetime(2100, 1, 1),
        ],
        "microseconds apart": [datetime(1970, 1, 1) + n * TICK for n in range(-20, 20)],
        "scattered": [
            day(random.Random(n).randrange(-90_000, 90_000)) for n in range(200)
        ],
        None: [day(1), day(1)],
        "none": [],
    },
    "bigint": {
        "extremes": [-(2**63) + 1, -17, -16, 0, 2**63 - 2],
        "keys": range(2024010100, 2024010130),
        "none": [],
    },
}


@pytest.mark.parametrize("kind, threshold", [("timestamp_ntz", -1), ("bigint", "10m")])
def test_assigns_partitions_per_group_without_collecting_boundaries(
    spark, monkeypatch, kind, threshold
):
    groups = BOUNDARY_CASES[kind]
    step = 1 if kind == "bigint" else TICK
    keys = [
        None,
        *{
            value + offset * step
            for values in groups.values()
            for value in values
            for offset in (-1, 0, 1)
        },
    ]
    rows = [(group, key) for group in groups for key in keys * 2]
    boundary_rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_small_df(spark, rows, f"g string, k {kind}")
    boundaries_df = create_small_df(spark, boundary_rows, f"g string, boundary {kind}")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        with monkeypatch.context() as patch:
            patch.setattr(type(df), "collect", None)
            joined_df = join_ranges(df, "k", boundaries_df, ["g"])
        actual = bag(row.values() for row in joined_df.toArrow().to_pylist())
    boundaries = {
        group: Boundaries(values, kind == "bigint") for group, values in groups.items()
    }
    assert actual == bag(
        (
            g,
            k,
            n := boundaries[g].number_of(k),
            boundaries[g].lower(n),
            boundaries[g].upper(n),
        )
        for g, k in rows
    )
    assert "NestedLoop" not in get_executed_plan(joined_df) and (
        "SortMergeJoin" in get_executed_plan(joined_df)
    ) == (threshold == -1)


def test_timestamp_boundaries_accept_date_keys_and_reject_integer_keys(spark):
    boundaries_df = create_small_df(
        spark, [(day(2),), (day(2, hours=12),)], "boundary timestamp_ntz"
    )
    dates_df = create_small_df(
        spark, [(day(n).date(),) for n in (1, 2, 3)], "`the key` date"
    )
    assert [
        row[1]
        for row in sorted(join_ranges(dates_df, "the key", boundaries_df).collect())
    ] == [1, 2, 3]
    with pytest.raises(InvalidSetup):
        join_ranges(spark.range(1), "id", boundaries_df)


@pytest.fixture
def shared(spark):
    """Return a shared table and a catalog of five partition functions with boundaries on days 2, 5 and 8.

    Each function has rows on days 1, 1, 3 and 9.
    """
    overrides = {
        "archives": {"is_archive": True},
        "drops": {"days_to_keep_data": 4},
        "paused": {"is_active": False},
    }
    overrides |= {"Odd": {"boundary_unit": "Daily"}, "Bad": {"boundary_unit": ""}}
    functions = [
        {"function_id": n, "table_id": n, "policy_id": n, "function_name": name}
        for n, name in enumerate(overrides)
    ]
    defaults = DEFAULT_POLICY | {
        "db_name": "db",
        "key_type": "date",
        "days_to_keep_data": 5,
        "is_system": False,
    }
    slots = [
        function | {"boundary_time": day(n)}
        for function in functions
        for n in (2, 5, 8)
    ]
    policies = [
        function | overrides[function["function_name"]] for function in functions
    ]
    catalog = make_catalog(
        spark,
        partition_functions=make_input_table(
            spark, "partition_functions", functions, **defaults
        ),
        catalog_tables=make_input_table(
            spark, "catalog_tables", functions, table_name="t", **defaults
        ),
        retention_policies=make_input_table(
            spark, "retention_policies", policies, **defaults
        ),
        partition_slots=make_input_table(spark, "partition_slots", slots),
    )
    rows = [
        ("DB", name and name.upper(), day(n))
        for name in [*overrides, "unknown", None]
        for n in (1, 1, 3, 9)
    ]
    df = create_small_df(
        spark, rows, "db_name string, function_name string, at timestamp_ntz"
    )
    return KeyedTable("log", df, "at"), catalog


def test_shared_table_purge_applies_matching_policy_to_each_row(
    warehouse, tmp_path, shared
):
    target = str(tmp_path / "result")
    assert purge_shared_table(*shared, NOW).purges.count() == 3 and not get_file_mtimes(
        tmp_path
    )
    result = purge_shared_table(
        *shared, NOW, target=target, log=warehouse.log, dry_run=False
    )
    purged_rows = [("DB", "ARCHIVES", day(1))] * 2 + [
        ("DB", "DROPS", day(n)) for n in (1, 1, 3)
    ]
    assert bag(result.live) == bag(shared[0].rows) - bag(purged_rows)
    assert bag(result.archived) == bag(
        (*row, 0, day(2)) for row in purged_rows[:2]
    ) and result.error.functions == ["Odd", "Bad"]
    log_df = (
        warehouse.log.read()
        .orderBy("log_id")
        .select("step_name", "function_name", "boundary_time", "row_total")
    )
    assert log_df.collect() == [
        ("ARCHIVE", "archives", day(2), 2),
        *(
            ("TRUNCATE PARTITION", *entry)
            for entry in [
                ("archives", day(2), 2),
                ("drops", day(2), 2),
                ("drops", day(5), 1),
            ]
        ),
    ]
    with pytest.raises(InvalidSetup, match="earlier run"):
        purge_shared_table(
            *shared, NOW, target=target, log=warehouse.log, dry_run=False
        )


def test_shared_table_purge_aborts_when_archive_is_corrupt(
    warehouse, tmp_path, shared, monkeypatch
):
    original_write = Folder.write_rows

    def write_corrupted(folder, df, *args):
        # Simulate corruption by setting the timestamp of archived rows to null.
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        original_write(
            folder,
            (
                df.withColumn("at", null_timestamp)
                if "upper_boundary" in df.columns
                else df
            ),
            *args,
        )

    monkeypatch.setattr(Folder, "write_rows", write_corrupted)
    with pytest.raises(VerificationFailed):
        purge_shared_table(
            *shared,
            NOW,
            target=str(tmp_path / "result"),
            log=warehouse.log,
            dry_run=False,
        )
    assert not get_file_mtimes(tmp_path / "result")
