"""Tests for warehouse-wide storage usage, checked against files on disk and single-family maintenance results."""

import shutil
from pathlib import Path

from tests.support import (
    NOW,
    POLICY,
    bag,
    column,
    get_file_mtimes,
    store_test_family,
    make_input_table,
)
from tideline import Warehouse, space_by_state, warehouse_folders
from tideline.cli import main
from tideline.jobs.schedule import maintain_stored


def policies(spark, *active, paused=()):
    rows = [
        {"policy_id": policy_id, "function_name": name, "is_active": name in active}
        for policy_id, name in enumerate([*active, *paused])
    ]
    window_config = {
        "boundary_unit": "Day",
        "days_to_keep_data": POLICY.days_to_keep,
        "num_future_partitions": 4,
    }
    return make_input_table(
        spark, "retention_policies", rows, db_name="DB", **window_config
    )


def test_each_file_has_one_state_and_only_released_folders_are_exported_for_deletion(
    spark, warehouse, tmp_path
):
    for function_name in ("pf", "due soon", "_paused"):
        store_test_family(warehouse, function=function_name)
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "inherited"))
    )
    result = maintain_stored(copied_warehouse, POLICY, NOW, dry_run=False)
    released_folders = copied_warehouse.family("db", "pf").released()
    orphan_dir = Path(
        copied_warehouse.family_path("db", "pf"),
        "data",
        "write_id=bets-killed",
        "range_start=0",
    )
    shutil.copytree(
        next(iter(get_file_mtimes(copied_warehouse.families_path))).parent, orphan_dir
    )

    policies_df = policies(spark, "PF", "Due Soon", paused=["_paused"])
    report_rows = space_by_state(
        warehouse_folders(copied_warehouse, policies_df, NOW, count_rows=True)
    ).collect()

    def sum_bytes(*states):
        return sum(row.size_bytes for row in report_rows if row.state in states)

    assert sum_bytes("expired") == result.expired_bytes and sum_bytes(
        "released"
    ) == sum(released_folders.values())
    assert sum_bytes("leftover") == sum(
        file.stat().st_size for file in get_file_mtimes(orphan_dir)
    )
    bytes_on_disk = sum(
        file.stat().st_size for file in get_file_mtimes(copied_warehouse.families_path)
    )
    assert sum_bytes("kept", "expired", "released", "leftover") == bytes_on_disk
    assert bag(
        [
            (row.function_name, row.state, row.row_count)
            for row in report_rows
            if row.table_name == "bets"
        ]
    ) == bag(
        [
            ("pf", "kept", 4),
            ("due soon", "kept", 4),
            ("due soon", "expired", 4),
            ("_paused", "kept", 8),
        ]
    )

    policies_df.write.parquet(f"{tmp_path}/policies")
    options = [
        "--policies",
        f"{tmp_path}/policies",
        "--now",
        NOW.isoformat(),
        "--released-to",
        f"{tmp_path}/work",
    ]
    assert main(["warehouse-space", copied_warehouse.root, *options]) == 0
    assert sorted(column(spark.read.parquet(f"{tmp_path}/work"), "uri")) == sorted(
        released_folders
    )


def test_empty_warehouse_has_no_folders(spark, warehouse):
    assert warehouse_folders(warehouse, policies(spark, "pf"), NOW).isEmpty()
