"""Tests for the scheduled maintenance job, policy registry, warehouse catalog and CLI."""

import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    DAILY_BOUNDARIES,
    RETAINED_ROWS,
    NOW,
    POLICY,
    ROWS,
    bag,
    make_bets_df,
    column,
    get_file_mtimes,
    store_test_family,
    make_input_table,
)
from tideline import KeyedTable, PolicyRegistry, maintain_all, store_family
from tideline.audit.failures import summarize_failed_functions
from tideline.audit.reconciling import (
    find_purges_without_archive,
    find_unapplied_boundary_changes,
)
from tideline.cli import main
from tideline.errors import ConstraintViolated
from tideline.fleet.inventory import build_warehouse_catalog
from tideline.fleet.preview import preview_all
from tideline.jobs.registry import DEFAULT_POLICY
from tideline.jobs.schedule import build_policy_table
from tideline.operators.archiving import restore_archives
from tideline.operators.switching import truncate_partitions
from tideline.session import create_small_df

POLICY_DEFAULTS = DEFAULT_POLICY | {
    "insert_time": NOW,
    "db_name": "DB",
    "days_to_keep_data": 5,
    "num_future_partitions": 4,
}

POLICIES = [
    {"policy_id": 5, "function_name": "Second_größe +", "is_archive": True},
    {"policy_id": 1, "function_name": "pf", "is_merge": False},
    {"policy_id": 4, "function_name": "missing"},
    {"policy_id": 2, "function_name": "odd_unit", "boundary_unit": "Daily"},
    {"policy_id": 3, "function_name": "paused", "is_active": False},
]


@pytest.fixture
def policies(spark, warehouse):
    for function_name in ("pf", "second_größe +", "odd_unit", "paused"):
        store_test_family(warehouse, function=function_name)
    return make_input_table(spark, "retention_policies", POLICIES, **POLICY_DEFAULTS)


def test_policy_failures_are_isolated_and_reported_in_one_error(warehouse, policies):
    outcomes_df, error = maintain_all(
        policies, warehouse, NOW, dry_run=False, count_live=True
    )
    assert [row[2:7] for row in outcomes_df.collect()] == [
        ("done", 6, 0, 6, 14),
        ("failed", None, None, None, None),
        ("skipped", None, None, None, None),
        ("failed", None, None, None, None),
        ("done", 6, 6, 6, 11),
    ]
    assert error.functions == ["odd_unit", "missing"]
    for function_name in ("odd_unit", "paused"):
        assert bag(warehouse.family("db", function_name).read("bets")) == bag(
            ROWS["bets"]
        )

    log_df = warehouse.log.read()
    assert column(summarize_failed_functions(log_df), "failed_functions") == [
        "odd_unit, missing"
    ]
    assert find_purges_without_archive(log_df, policies).count() == 0
    assert (
        find_purges_without_archive(
            log_df.filter("step_name != 'ARCHIVE'"), policies
        ).count()
        == 5
    )
    assert (
        find_unapplied_boundary_changes(
            log_df, build_warehouse_catalog(warehouse, policies)
        ).count()
        == 0
    )


def test_dry_run_writes_nothing_and_matches_catalog_preview(warehouse, policies):
    mtimes_before = get_file_mtimes(warehouse.root, "*")
    outcomes_df, error = maintain_all(policies, warehouse, NOW)
    catalog = build_warehouse_catalog(warehouse, policies)
    common_columns = ["policy_id", "status", "rows_purged"]
    preview_df, expected_error = preview_all(catalog, NOW)
    preview_rows = preview_df.withColumnRenamed(
        "rows_to_purge", "rows_purged"
    ).collect()
    assert bag([row[name] for name in common_columns] for row in preview_rows) == bag(
        outcomes_df.select(*common_columns)
    )
    assert max(preview_rows)[3:] == (4, 6, 5, 3, 2)
    assert expected_error.functions == [f"db.{name}" for name in error.functions]
    assert get_file_mtimes(warehouse.root, "*") == mtimes_before


def test_each_policy_archives_to_its_mapped_archive_root(spark, warehouse, tmp_path):
    archive_paths = {"near": tmp_path / "never written", "far": "X:\\archives"}
    archive_roots = {
        str(path): str(tmp_path / f"{function_name} storage")
        for function_name, path in archive_paths.items()
    }
    rows = [
        {
            "policy_id": n,
            "function_name": name,
            "archive_path": str(archive_paths[name]),
        }
        for n, name in enumerate(archive_paths)
    ]
    families = {
        function_name: store_test_family(
            warehouse, {"bets": ROWS["bets"]}, function=function_name
        )
        for function_name in archive_paths
    }
    mapped_warehouse = replace(warehouse, archive_roots=archive_roots)
    policies_df = make_input_table(
        spark, "retention_policies", rows, **POLICY_DEFAULTS | {"is_archive": True}
    )
    assert maintain_all(policies_df, mapped_warehouse, NOW, dry_run=False).error is None
    for function_name, family in families.items():
        assert get_file_mtimes(tmp_path / f"{function_name} storage")
        restore_archives(
            family,
            "bets",
            mapped_warehouse.archive(
                "db", function_name, str(archive_paths[function_name])
            ),
        )
        assert bag(family.read("bets")) == bag(ROWS["bets"])
    assert not archive_paths["near"].exists() and not get_file_mtimes(
        f"{warehouse.root}/archives"
    )


def test_invalid_archive_location_keeps_rows_and_does_not_block_other_policies(
    spark, warehouse, tmp_path
):
    (tmp_path / "a file").write_text("")
    archive_roots = {
        "blocked": tmp_path / "a file",
        "inside": warehouse.family_path("db", "inside"),
        "good": tmp_path / "cold",
    }
    function_names = ["unmapped", *archive_roots]
    families = [
        store_test_family(warehouse, {"bets": ROWS["bets"]}, function=name)
        for name in function_names
    ]
    policies_df = build_policy_table(
        spark,
        [
            replace(POLICY, function_name=name, archive=True, archive_path=name)
            for name in function_names
        ],
    )
    outcomes_df, error = maintain_all(
        policies_df, replace(warehouse, archive_roots=archive_roots), NOW, dry_run=False
    )

    assert error.functions == function_names[:3] and column(
        outcomes_df, "rows_archived"
    ) == [None, None, None, 4]
    assert [bag(family.read("bets")) for family in families] == [
        bag(ROWS["bets"])
    ] * 3 + [bag(RETAINED_ROWS["bets"])]
    assert all(
        family.layout().boundaries == DAILY_BOUNDARIES for family in families[:3]
    )
    log_df = warehouse.log.read()
    assert column(summarize_failed_functions(log_df), "failed_functions") == [
        ", ".join(function_names[:3])
    ]
    logged_paths = column(log_df.filter("step_name = 'ARCHIVE'"), "physical_name")
    assert set(logged_paths) == {
        f"file:{file.parent}" for file in get_file_mtimes(tmp_path / "cold")
    }
    assert not get_file_mtimes(f"{warehouse.root}/archives")


def test_job_in_another_process_reports_released_folders_without_deleting_them(
    spark, warehouse, tmp_path
):
    family = store_test_family(warehouse)
    policies_path = str(tmp_path / "policies")
    make_input_table(
        spark,
        "retention_policies",
        POLICIES[1:2],
        **POLICY_DEFAULTS | {"is_split": False},
    ).write.parquet(policies_path)
    mtimes_before = get_file_mtimes(family.path)
    args = [
        "run-policies",
        warehouse.root,
        "--policies",
        policies_path,
        "--now",
        NOW.isoformat(),
        "--execute",
    ]
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell"
    }
    result = subprocess.run(
        [sys.executable, "-m", "tideline", *args],
        cwd=Path(__file__).parents[1],
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    headers, values = (
        [cell.strip() for cell in line.split("|")]
        for line in result.stdout.splitlines()
        if "|" in line
    )
    expected = {
        "rows_purged": "6",
        "rows_live": "NULL",
        "released_folders": "5",
        "released_mb": "1",
    }
    assert dict(zip(headers, values)).items() >= expected.items()
    assert (get_file_mtimes(family.path), len(family.released())) == (mtimes_before, 5)
    assert bag(family.read("bets")) == bag(RETAINED_ROWS["bets"])


def test_catalog_does_not_read_old_layouts_or_released_files(warehouse, monkeypatch):
    family = store_test_family(warehouse)
    monkeypatch.setattr("tideline.sources.folders._made", set())
    truncate_partitions(family, [1, 2, 3, 4])
    released_files = [
        file
        for folder in family.released()
        for file in get_file_mtimes(folder.removeprefix("file:"))
    ]
    for file in [*released_files, *sorted(get_file_mtimes(family.path, "*.json"))[:-1]]:
        # Deliberately corrupt the file so that reading it would fail.
        file.write_text('{"version": 99}')
    assert sum(column(build_warehouse_catalog(warehouse, None).sizes, "row_total")) == 6


@pytest.mark.parametrize("opened_by", ["tasks", "Spark's readers"])
def test_catalog_does_not_collect_folder_names_to_the_driver(
    spark, warehouse, monkeypatch, opened_by
):
    bets_df = make_bets_df(spark, ROWS["bets"]).selectExpr(
        "*", "parse_json(string(id)) AS details"
    )
    family = store_family(
        warehouse.family_path("db", "größe +"),
        DAILY_BOUNDARIES,
        [KeyedTable("bets", bets_df, "at")],
    )
    # Simulate a partial write left behind by a killed job.
    (orphan_dir := Path(family.path, "data", "write_id=bets-0", "range_start=1")).mkdir(
        parents=True
    )
    (orphan_dir / "part-0.parquet").write_text("half a file")
    if opened_by != "tasks":
        monkeypatch.setattr("tideline.sources.listing.ARROW_SCHEMES", {})
    with monkeypatch.context() as patch:
        for action in ("collect", "toLocalIterator", "toArrow"):
            patch.setattr(type(bets_df), action, None)
        sizes_df = build_warehouse_catalog(warehouse, None).sizes.select(
            "partition_number", "row_total"
        )
    assert bag(sizes_df) == bag([(1, 1), (2, 2), (4, 1), (5, 1), (10, 1), (13, 2)])


def test_empty_warehouse_has_empty_catalog(warehouse):
    assert build_warehouse_catalog(warehouse, None).sizes.count() == 0


def test_registry_keeps_one_policy_per_function(spark, warehouse):
    registry = PolicyRegistry.create(
        warehouse,
        make_input_table(spark, "retention_policies", POLICIES[4:], **POLICY_DEFAULTS),
    )
    function_rows = [
        (9, "db", "Late"),
        (7, "db", "PAUSED"),
        (8, "db", "early"),
        (10, "DB", "late"),
    ]
    functions_df = create_small_df(
        spark, function_rows, "function_id bigint, db_name string, function_name string"
    )
    for _ in range(2):
        registry.submit(functions_df, NOW, {"days_to_keep_data": 9})
        stored_df = registry.read().select(
            "policy_id", "function_name", "days_to_keep_data"
        )
        assert bag(stored_df) == bag(
            [(3, "paused", 5), (4, "early", 9), (5, "Late", 9)]
        )
    assert warehouse.log.read().count() == 0
    with pytest.raises(SparkRuntimeException, match="boundary_unit must not be null"):
        registry.submit(
            functions_df.replace("early", "other"), NOW, {"boundary_unit": None}
        )


def test_registry_rejects_duplicate_database_and_function(spark, warehouse):
    duplicate_rows = [
        {"policy_id": 1, "function_name": "pf"},
        {"policy_id": 2, "function_name": "PF"},
    ]
    with pytest.raises(ConstraintViolated):
        PolicyRegistry.create(
            warehouse,
            make_input_table(
                spark, "retention_policies", duplicate_rows, **POLICY_DEFAULTS
            ),
        )


def test_cli_end_to_end_from_onboarding_to_restore(spark, warehouse, tmp_path, capsys):
    initial_path, incremental_path, policies_path = (
        str(tmp_path / name) for name in ("first", "later", "rules")
    )
    make_bets_df(spark, ROWS["bets"][:7]).write.parquet(initial_path)
    make_bets_df(spark, ROWS["bets"][7:]).write.parquet(incremental_path)
    make_input_table(
        spark, "retention_policies", POLICIES[2:3], **POLICY_DEFAULTS
    ).write.parquet(policies_path)
    family = warehouse.family("db", "pf")
    family_args = [warehouse.root, "db", "pf"]
    window_args = ["--unit", "day", "--ahead", "0"]
    now_args = ["--now", str(NOW)]

    assert (
        main(
            [
                "onboard",
                *family_args,
                *window_args,
                "--table",
                "bets",
                initial_path,
                "at",
            ]
        )
        == 0
    )
    assert (
        main(["load", *family_args, "bets", incremental_path])
        == main(["load", *family_args, "bets", incremental_path])
        == 0
    )
    assert main(["compact", *family_args, "bets"]) == 0
    assert len(family.layout().folders("bets", [13])) == 1
    assert (
        main(["maintain", *family_args, *window_args, *now_args, "--keep-days", "5"])
        == 0
    )
    assert capsys.readouterr().out.count("TRUNCATE PARTITION") == 4
    assert bag(family.read("bets")) == bag(ROWS["bets"])

    assert [
        main(["register", *family_args, *window_args, "--keep-days", "5", "--archive"])
        for _ in range(2)
    ] == [0, 1]
    assert main(["run-policies", warehouse.root, *now_args, "--execute"]) == 0
    assert bag(family.read("bets")) == bag(RETAINED_ROWS["bets"])
    assert main(["restore", *family_args, "bets"]) == 0
    assert bag(family.read("bets")) == bag(ROWS["bets"])

    assert (
        main(
            [
                "run-policies",
                warehouse.root,
                "--policies",
                policies_path,
                "--database",
                "db",
            ]
        )
        == 1
    )
    assert "maintenance failed for missing" in capsys.readouterr().err
    assert main(["released", *family_args, "--leftovers"]) == 0
    assert capsys.readouterr().out == ""


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert "expiring_order_partitions" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "expiring_order_partitions",
                str(data_dir / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 82
