import contextlib
import itertools
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    DAILY_BOUNDARIES,
    EXPIRED_ROWS,
    RETAINED_ROWS,
    NOW,
    POLICY,
    ROWS,
    bag,
    make_bets_df,
    column,
    day,
    get_file_mtimes,
    store_test_family,
)
from tideline import Archive, Family, KeyedTable, Warehouse, append, maintain
from tideline.audit.failures import error_events
from tideline.audit.runs import compute_maintenance_totals, build_run_history
from tideline.errors import ArchiveConflict, ExportFailed, InvalidSetup, RunStopped
from tideline.jobs.maintenance import plan_dry_run
from tideline.jobs.purging import settle_staging
from tideline.jobs.schedule import maintain_stored
from tideline.operators.archiving import archive_partitions
from tideline.operators.switching import STAGED_MARKER, create_staging
from tideline.plans.steps import StepName
from tideline.sources.archive import ARCHIVE_NAME
from tideline.sources.change import Change
from tideline.sources.folders import MountedFolder

ARCHIVE_POLICY = replace(POLICY, archive=True)
POLICIES_BY_MODE = {
    "in place": ARCHIVE_POLICY,
    "via staging": replace(ARCHIVE_POLICY, via_staging=True),
}
BOUNDARIES_AFTER_SLIDE = tuple(day(number) for number in range(4, 15))


def execute(warehouse, policy, now=NOW, **options):
    return maintain_stored(warehouse, policy, now, dry_run=False, **options)


def read_ordered_log(warehouse):
    return warehouse.log.read().orderBy("log_id")


def archived(warehouse, table):
    definition = warehouse.family("db", "pf").layout().table(table)
    return bag(warehouse.archive("db", "pf").read(definition).drop(ARCHIVE_NAME))


def assert_maintenance_complete(warehouse):
    snapshot = warehouse.family("db", "pf").snapshot()
    assert snapshot.boundaries.values == BOUNDARIES_AFTER_SLIDE
    for table in ROWS:
        assert bag(snapshot.placed(table)) == bag(
            (*row, snapshot.boundaries.number_of(row[1]))
            for row in RETAINED_ROWS[table]
        )
        assert archived(warehouse, table) == bag(EXPIRED_ROWS[table])
    assert sorted(snapshot.layout.tables) == ["bets", "visits"]
    assert sorted(snapshot.layout.marks) == ["sealed/bets", "sealed/visits"]


@pytest.mark.parametrize("policy", POLICIES_BY_MODE.values(), ids=POLICIES_BY_MODE)
def test_executed_steps_match_default_dry_run(spark, warehouse, policy):
    store_test_family(warehouse)
    mtimes_before = get_file_mtimes(warehouse.root, "*")
    planned = maintain_stored(warehouse, policy, NOW)
    assert get_file_mtimes(warehouse.root, "*") == mtimes_before
    in_memory_tables = [
        KeyedTable(name, make_bets_df(spark, rows), "at") for name, rows in ROWS.items()
    ]
    assert (
        plan_dry_run(in_memory_tables, DAILY_BOUNDARIES, policy, NOW).steps
        == planned.steps
    )

    run = execute(warehouse, policy)
    assert (run.rows_purged, run.rows_archived, run.rows_moved) == (6, 6, 2)
    steps_df = read_ordered_log(warehouse).select(
        "step_name", "table_name", "partition_number", "boundary_time", "row_total"
    )
    assert bag(steps_df) == bag(planned.steps)
    assert_maintenance_complete(warehouse)


def test_maintenance_is_idempotent(warehouse):
    family = store_test_family(warehouse)
    unchanged_folders = family.layout().folders("bets", [5, 10])
    execute(warehouse, ARCHIVE_POLICY)
    state_before = family.layout(), get_file_mtimes(family.path)
    execute(warehouse, ARCHIVE_POLICY)
    assert (family.layout(), get_file_mtimes(family.path)) == state_before
    assert set(unchanged_folders) < family.layout().live_folders
    assert column(build_run_history(warehouse.log.read()), "outcome") == [
        "clean",
        "clean",
    ]


def test_purge_runs_with_merge_and_split_disabled(warehouse):
    family = store_test_family(warehouse)
    execute(warehouse, replace(POLICY, merge=False, split=False))
    assert (family.layout().boundaries, bag(family.read("bets"))) == (
        DAILY_BOUNDARIES,
        bag(RETAINED_ROWS["bets"]),
    )
    assert set(column(read_ordered_log(warehouse), "step_name")) == {
        "Start",
        "TRUNCATE PARTITION",
        "End",
    }


def test_invalid_setup_fails_before_any_change_and_is_logged(spark, warehouse):
    family = store_test_family(warehouse)
    Family.create(spark, warehouse.family_path("db", "bare"), DAILY_BOUNDARIES, [])
    for name, error_pattern in [("missing", "unknown function"), ("bare", "no tables")]:
        for dry_run in (True, False):
            with pytest.raises(InvalidSetup, match=error_pattern):
                maintain_stored(
                    warehouse, replace(POLICY, function_name=name), NOW, dry_run
                )
    with pytest.raises(InvalidSetup, match="archives"):
        maintain(family, ARCHIVE_POLICY, NOW, log=warehouse.log, dry_run=False)

    assert bag(family.read("bets")) == bag(ROWS["bets"])
    events_df = error_events(warehouse.log.read()).select(
        "step_name", "is_parsed", "error_number"
    )
    assert bag(events_df) == bag([("Start", True, InvalidSetup.number)] * 3)


@pytest.mark.parametrize("policy", POLICIES_BY_MODE.values(), ids=POLICIES_BY_MODE)
def test_late_rows_missing_from_archive_are_not_purged(
    spark, warehouse, policy, tmp_path
):
    family = store_test_family(warehouse)
    late_row = (20, day(1, hours=5), "late")
    archive_partitions(family.snapshot(), "bets", [1, 2], warehouse.archive("db", "pf"))
    append(family, "bets", make_bets_df(spark, [late_row]))
    with pytest.raises(ArchiveConflict, match="bets partition 2"):
        execute(warehouse, policy)
    assert bag(family.read("bets")) == bag(
        [*RETAINED_ROWS["bets"], *ROWS["bets"][1:3], late_row]
    )
    assert (bag(family.read("visits")), family.layout().boundaries) == (
        bag(RETAINED_ROWS["visits"]),
        DAILY_BOUNDARIES,
    )
    assert column(
        read_ordered_log(warehouse).filter("error_xml IS NOT NULL"), "partition_number"
    ) == [2]

    second_archive = Archive(spark, str(tmp_path / "second archive"))
    maintain(
        family, policy, NOW, log=warehouse.log, archive=second_archive, dry_run=False
    )
    assert second_archive.read(family.layout().table("bets")).count() == 3
    assert_maintenance_complete(warehouse)


@pytest.mark.parametrize("policy", POLICIES_BY_MODE.values(), ids=POLICIES_BY_MODE)
def test_supplements_contain_only_row_copies_missing_from_archive(
    spark, warehouse, policy, monkeypatch
):
    monkeypatch.setattr("tideline.operators.verification.COPIES_AT_ONCE", 2)
    family = store_test_family(warehouse)
    archive = warehouse.archive("db", "pf")
    expected = bag(EXPIRED_ROWS["bets"])
    archive_partitions(family.snapshot(), "bets", [4], archive)
    for late_rows in (ROWS["bets"][3:4] * 5, [(20, None, "after the merge")]):
        append(family, "bets", make_bets_df(spark, late_rows))
        execute(warehouse, replace(policy, supplement=True))
        expected += bag(late_rows)
        assert (archived(warehouse, "bets"), bag(family.read("bets"))) == (
            expected,
            bag(RETAINED_ROWS["bets"]),
        )
    assert [name for name in archive.names() if "late" in name] == [
        f"bets_20240104_000000000_late{n}" for n in (1, 2)
    ]


@pytest.mark.parametrize("policy", POLICIES_BY_MODE.values(), ids=POLICIES_BY_MODE)
def test_late_duplicate_of_purged_row_is_archived_and_logged(spark, warehouse, policy):
    repeated_row = (1, None, "same")
    new_row = (2, None, "new")
    family = store_test_family(warehouse, {"bets": [(3, day(3), "same")]})
    execute(warehouse, policy)
    for late_rows in ([(3, day(3), "same"), repeated_row], [repeated_row, new_row]):
        expected = archived(warehouse, "bets") + bag(late_rows)
        append(family, "bets", make_bets_df(spark, late_rows))
        with pytest.raises(ArchiveConflict):
            execute(warehouse, policy)
        run = execute(warehouse, replace(policy, supplement=True))
        assert (run.rows_archived, run.rows_purged, archived(warehouse, "bets")) == (
            2,
            2,
            expected,
        )
    assert column(
        read_ordered_log(warehouse).filter("step_name = 'ARCHIVE'"), "row_total"
    ) == [1, 2, 2]


def test_failed_export_is_switched_back_and_earlier_exports_are_kept(
    warehouse, monkeypatch
):
    family = store_test_family(warehouse)
    original_publish = Archive.publish
    for table in ROWS:
        create_staging(family, table)

    def fail_on_second_partition(self, written, name, table):
        if name == "bets_20240102_000000000":
            assert bag(family.read("bets_Empty")) == bag(EXPIRED_ROWS["bets"])
            raise OSError("disk full")
        original_publish(self, written, name, table)

    monkeypatch.setattr(Archive, "publish", fail_on_second_partition)
    with pytest.raises(ExportFailed, match="disk full"):
        execute(
            warehouse, replace(ARCHIVE_POLICY, via_staging=True, create_staging=False)
        )
    assert (archived(warehouse, "bets"), bag(family.read("bets"))) == (
        bag(ROWS["bets"][:1]),
        bag(ROWS["bets"][1:]),
    )
    assert family.read("bets_Empty").count() == 0
    failures_df = (
        read_ordered_log(warehouse)
        .filter("error_xml IS NOT NULL")
        .select("table_name", "partition_number")
    )
    assert bag(failures_df) == bag([("bets", 2)])
    assert not {"MERGE", "SPLIT", "End"} & set(
        column(read_ordered_log(warehouse), "step_name")
    )


def test_concurrent_run_taking_over_staging_tables_causes_no_data_loss(
    warehouse, monkeypatch
):
    family = store_test_family(warehouse)
    original_commit = Change.commit
    pending_takeovers = ["one"]

    def commit_then_simulate_takeover(change):
        original_commit(change)
        if (
            STAGED_MARKER in family.layout().marks
            and pending_takeovers
            and pending_takeovers.pop()
        ):
            settle_staging(family)

    monkeypatch.setattr(Change, "commit", commit_then_simulate_takeover)
    execute(warehouse, replace(ARCHIVE_POLICY, via_staging=True, merge=False))
    for table in ROWS:
        assert (bag(family.read(table)), archived(warehouse, table)) == (
            bag(ROWS[table]),
            bag(EXPIRED_ROWS[table]),
        )
    execute(warehouse, replace(ARCHIVE_POLICY, via_staging=True))
    assert_maintenance_complete(warehouse)


def test_stopped_run_is_resumed_by_next_run(warehouse):
    family = store_test_family(warehouse)

    def run_until(*stop_point):
        with pytest.raises(RunStopped):
            execute(
                warehouse,
                ARCHIVE_POLICY,
                should_stop=lambda *point: point == stop_point,
            )
        return {table: family.read(table).count() for table in ROWS}

    assert run_until(StepName.TRUNCATE_PARTITION, "bets") == {"bets": 8, "visits": 4}
    archive_mtimes = get_file_mtimes(f"{warehouse.root}/archives", "*")
    assert run_until(StepName.TRUNCATE_PARTITION, "visits") == {"bets": 4, "visits": 4}
    run_until(StepName.SPLIT, "visits")
    assert family.layout().boundaries.values[-1] == day(12)
    assert day(13) in map(family.layout().start_of, family.layout().folders("bets"))

    execute(warehouse, ARCHIVE_POLICY)
    assert_maintenance_complete(warehouse)
    assert (get_file_mtimes(f"{warehouse.root}/archives", "*"), family.leftovers()) == (
        archive_mtimes,
        [],
    )
    assert sorted(column(build_run_history(warehouse.log.read()), "outcome")) == [
        "clean",
        *["cut_off"] * 3,
    ]


class SimulatedCrash(BaseException):
    """Simulates a process crash, after which no files are renamed or deleted."""


@pytest.mark.parametrize("policy", POLICIES_BY_MODE.values(), ids=POLICIES_BY_MODE)
def test_crash_after_any_durable_step_causes_no_data_loss_or_duplicates(
    warehouse, policy, monkeypatch
):
    family = store_test_family(warehouse)
    original_rename = MountedFolder._rename
    for crash_count in itertools.count():
        durable_rename_counter = itertools.count()

        def rename_until_crash(self, source, target):
            is_durable = (
                self.uri.endswith("layout")
                or "archives" in self.uri
                and not target.startswith(".")
            )
            if is_durable and next(durable_rename_counter) > (
                crash_count if policy.via_staging else 0
            ):
                raise SimulatedCrash
            original_rename(self, source, target)

        with monkeypatch.context() as patch:
            patch.setattr(MountedFolder, "_rename", rename_until_crash)
            patch.setattr(MountedFolder, "_delete", lambda self, name: None)
            try:
                execute(warehouse, policy)
                break
            except SimulatedCrash:
                for table in ROWS:
                    stored_rows = [
                        bag(family.read(name))
                        for name in family.layout().tables
                        if name.startswith(table)
                    ]
                    assert sum(stored_rows, bag([])) | archived(
                        warehouse, table
                    ) == bag(ROWS[table])
    assert crash_count >= 5
    assert_maintenance_complete(warehouse)


def test_folders_from_earlier_process_are_released_but_not_deleted(
    spark, warehouse, tmp_path
):
    store_test_family(warehouse)
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "inherited"))
    )
    family = copied_warehouse.family("db", "pf")
    mtimes_before = get_file_mtimes(copied_warehouse.root)
    run = execute(copied_warehouse, ARCHIVE_POLICY)
    assert_maintenance_complete(copied_warehouse)
    assert mtimes_before.items() <= get_file_mtimes(copied_warehouse.root).items()
    rewritten_rows = [*ROWS["bets"][-2:], ROWS["visits"][-1]]
    assert bag(spark.read.parquet(*run.released)) == bag(
        EXPIRED_ROWS["bets"] + EXPIRED_ROWS["visits"] + rewritten_rows
    )
    assert sum(run.released.values()) > run.expired_bytes > 0
    reclaim_log_df = (
        read_ordered_log(copied_warehouse)
        .filter("step_name = 'RECLAIM'")
        .select("size_mb", "command_text")
    )
    assert bag(reclaim_log_df) == bag(
        [(0, "0 bytes freed; 5 released folders of 1 MB await deletion")]
    )
    assert (
        compute_maintenance_totals(copied_warehouse.log.read())
        .filter("level_name = 'all'")
        .first()
        .freed_mb
        == 0
    )

    for folder in family.reclaim():
        shutil.rmtree(Path(folder.removeprefix("file:")))
    assert (family.reclaim(), family.layout().released) == ([], ())
    assert_maintenance_complete(copied_warehouse)


def test_every_folder_is_live_or_released_after_process_restarts(
    warehouse, monkeypatch
):
    family = store_test_family(warehouse)
    for stop_point in [
        (StepName.TRUNCATE_PARTITION, "visits"),
        (StepName.SPLIT, "visits"),
        None,
    ]:
        monkeypatch.setattr("tideline.sources.folders._made", set())
        with contextlib.suppress(RunStopped):
            run = execute(
                warehouse,
                ARCHIVE_POLICY,
                should_stop=lambda *point: point == stop_point,
            )
    assert_maintenance_complete(warehouse)
    live_uris = set(map(family.data.uri_of, family.layout().live_folders))
    assert {
        f"file:{file.parent}" for file in get_file_mtimes(family.path)
    } == live_uris | set(run.released)
