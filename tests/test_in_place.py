"""Tests for in-place maintenance of plain tables, accessed by path or through the SQL catalog."""

import shutil
import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    POLICY,
    ROWS,
    bag,
    make_bets_df,
    column,
    day,
    get_file_mtimes,
)
from tideline import (
    AdoptedTable,
    Archive,
    maintain_in_place,
    maintain_registered,
    restore_in_place,
)
from tideline.cli import main
from tideline.errors import (
    ArchiveConflict,
    InvalidSetup,
    PartitionNotEmpty,
    SchemaMismatch,
)
from tideline.plans.steps import StepName
from tideline.sources.plain_tables import (
    FUNCTION_PROPERTY,
    RegisteredTable,
    register_table,
    write_plain_table,
)

# The cutoff is day 5. Bets are partitioned on days 1, 3, 4, 9, 12 and 13,
# so the day 4 partition extends past the cutoff and is retained.
RETAINED_IDS = [4, 5, 6, 7]


def make_dated_bets_df(spark, rows=ROWS["bets"], key="date(at)"):
    return make_bets_df(spark, rows).selectExpr("*", f"{key} AS day")


def ids(df):
    return sorted(column(df, "id"))


@pytest.fixture
def execute(spark, warehouse):
    def run(*paths, policy=POLICY, **options):
        tables = [AdoptedTable(spark, path) for path in paths]
        return maintain_in_place(
            tables, policy, NOW, log=warehouse.log, dry_run=False, **options
        )

    return run


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{tmp_path}/catalog'")
    return name


@pytest.mark.parametrize(
    "key", ["date(at)", "cast(date(at) AS timestamp_ntz)", "20240100 + day(at)"]
)
def test_parquet_readers_see_only_retained_rows_of_adopted_table(
    spark, warehouse, tmp_path, execute, key
):
    path = write_plain_table(
        make_dated_bets_df(spark, key=key), "day", f"{tmp_path}/their tables", "bets"
    )
    folder = Path(path.removeprefix("file:"))
    mtimes_before = get_file_mtimes(folder)
    size_before = sum(file.stat().st_size for file in get_file_mtimes(folder))
    planned = maintain_in_place([AdoptedTable(spark, path)], POLICY, NOW)
    assert get_file_mtimes(folder) == mtimes_before and not get_file_mtimes(
        folder, "*.json"
    )

    run = execute(path)
    assert (
        ids(spark.read.parquet(path))
        == sorted(pq.read_table(folder)["id"].to_pylist())
        == RETAINED_IDS
    )
    assert get_file_mtimes(folder).items() < mtimes_before.items()
    assert (
        run.freed_bytes
        == planned.expired_bytes
        == size_before - sum(file.stat().st_size for file in get_file_mtimes(folder))
    )
    log_df = warehouse.log.read().select(
        "step_name", "table_name", "partition_number", "boundary_time", "row_total"
    )
    assert bag(log_df) == bag(planned.steps) and (run.rows_purged, run.released) == (
        4,
        {},
    )
    assert list(AdoptedTable(spark, path).boundaries().times.values()) == [
        day(n) for n in (4, 9, 12, 13, 14)
    ]

    all_mtimes = get_file_mtimes(folder, "*")
    assert (
        not execute(path).steps_named(StepName.MERGE, StepName.SPLIT)
        and get_file_mtimes(folder, "*") == all_mtimes
    )


def test_externally_written_folders_are_archived_and_reported_but_not_deleted(
    spark, warehouse, tmp_path, execute
):
    path = str(tmp_path / "bets")
    archive = Archive(spark, f"{tmp_path}/cold")
    policy = replace(POLICY, archive=True)
    make_dated_bets_df(spark).selectExpr("*", "id % 2 AS shard").write.parquet(
        path, partitionBy=["day", "shard"]
    )
    mtimes_before = get_file_mtimes(path)
    for rows_archived in (4, 0):
        run = execute(path, policy=policy, archive=archive)
        assert (
            run.rows_archived,
            run.rows_purged,
            run.freed_bytes,
            get_file_mtimes(path),
        ) == (rows_archived, 0, 0, mtimes_before)
        assert (
            len(run.steps_named(StepName.RELEASE)) == len(run.released) == 3
            and not run.slide.merges
        )
    archived_df = spark.read.parquet(*map(archive.folder.uri_of, archive.names()))
    assert (
        bag(archived_df.select("id", "at", "note")) == bag(ROWS["bets"][:4])
        and "shard" in archived_df.columns
    )
    releases_df = warehouse.log.read().filter("step_name = 'RELEASE PARTITION'")
    assert set(column(releases_df, "physical_name")) == set(run.released)

    make_dated_bets_df(spark, [(20, day(3), "late")]).selectExpr(
        "*", "0 AS shard"
    ).write.parquet(path, "append", ["day", "shard"])
    with pytest.raises(ArchiveConflict):
        execute(path, policy=policy, archive=archive)
    for folder in run.released:
        shutil.rmtree(folder.removeprefix("file:"))
    assert (
        execute(path).slide.merges == [day(1), day(3)]
        and ids(spark.read.parquet(path)) == RETAINED_IDS
    )


def test_late_rows_are_archived_as_supplement_and_restored_with_base_archive(
    spark, warehouse, tmp_path, execute
):
    path = str(tmp_path / "bets")
    archive = warehouse.archive("db", "pf")
    policy = replace(POLICY, archive=True, supplement=True)
    late_rows = [(21, day(3), "late")] * 2
    for rows, rows_exported in ((ROWS["bets"], 4), (late_rows, 2), ([], 0)):
        make_dated_bets_df(spark, rows).selectExpr(
            "*", "id % 2 AS shard"
        ).write.parquet(path, "append", ["day", "shard"])
        run = execute(path, policy=policy, archive=archive)
        assert run.rows_exported == rows_exported
    assert column(
        warehouse.log.read().filter("physical_name LIKE '%late1'"), "row_total"
    ) == [2]
    for folder in run.released:
        shutil.rmtree(folder.removeprefix("file:"))

    assert restore_in_place(
        AdoptedTable(spark, path), archive, ["bets_20240104_000000000"]
    ) == {day(3)}
    assert main(["restore-in-place", warehouse.root, "db", "pf", path]) == 0
    restored_df = spark.read.parquet(path).filter("shard = id % 2")
    assert bag(restored_df.select("id", "at", "note")) == bag(ROWS["bets"] + late_rows)


@pytest.mark.parametrize(
    "key", ["cast(date(at) AS timestamp_ntz)", "20240100 + day(at)"]
)
def test_interrupted_restore_resumes_on_retry(
    spark, tmp_path, monkeypatch, execute, key
):
    path = write_plain_table(
        make_dated_bets_df(spark, key=key), "day", f"{tmp_path}/their tables", "bets"
    )
    archive = Archive(spark, f"{tmp_path}/cold")
    original_publish = AdoptedTable.publish
    execute(path, policy=replace(POLICY, archive=True), archive=archive)

    def publish_then_interrupt(table, draft):
        original_publish(table, draft)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AdoptedTable, "publish", publish_then_interrupt)
        restore_in_place(AdoptedTable(spark, path), archive)
    assert len(restore_in_place(AdoptedTable(spark, path), archive)) == 2
    assert bag(spark.read.parquet(path).drop("day")) == bag(ROWS["bets"])


def test_invalid_restore_fails_without_modifying_files(spark, tmp_path, execute):
    path = write_plain_table(make_dated_bets_df(spark), "day", str(tmp_path), "bets")
    archive = Archive(spark, f"{tmp_path}/cold")
    execute(path, policy=replace(POLICY, archive=True), archive=archive)
    mismatched_df = make_dated_bets_df(spark, [(31, day(20), "")]).selectExpr(
        "string(id) AS id", "day"
    )
    for error, df in (
        (PartitionNotEmpty, make_dated_bets_df(spark, [(30, day(1), "other")])),
        (SchemaMismatch, mismatched_df),
    ):
        df.write.parquet(path, "append", "day")
        mtimes_before = get_file_mtimes(tmp_path, "*")
        with pytest.raises(error):
            restore_in_place(AdoptedTable(spark, path), archive)
        assert get_file_mtimes(tmp_path, "*") == mtimes_before
    with pytest.raises(InvalidSetup):
        restore_in_place(AdoptedTable(spark, path), archive, ["unknown"])


def test_invalid_setup_is_rejected_before_modifying_files(spark, tmp_path, execute):
    string_key_path = write_plain_table(
        make_dated_bets_df(spark, key="date_format(at, 'EEE')"),
        "day",
        f"{tmp_path}/tables",
        "by_text",
    )
    date_key_path = write_plain_table(
        make_dated_bets_df(spark), "day", f"{tmp_path}/tables", "by_date"
    )
    make_bets_df(spark, ROWS["bets"]).write.parquet(f"{tmp_path}/tables/flat")
    mtimes_before = get_file_mtimes(tmp_path / "tables", "*")
    for path, policy, error_pattern in [
        (string_key_path, POLICY, "not string"),
        (f"{tmp_path}/tables/flat", POLICY, "<key>=<value>"),
        (f"{tmp_path}/tables/missing", POLICY, "<key>=<value>"),
        (date_key_path, replace(POLICY, unit="hour"), "hourly"),
        (date_key_path, replace(POLICY, archive=True), "archives"),
    ]:
        with pytest.raises(InvalidSetup, match=error_pattern):
            execute(path, policy=policy)
    assert get_file_mtimes(tmp_path / "tables", "*") == mtimes_before


@pytest.mark.parametrize(
    "rows", [[], ROWS["bets"][:1]], ids=["no rows", "null dates only"]
)
def test_table_without_dates_only_gets_future_boundaries(
    spark, tmp_path, execute, rows
):
    path = write_plain_table(
        make_dated_bets_df(spark, rows), "day", str(tmp_path), "bets"
    )
    assert execute(path).rows_purged == 0
    assert AdoptedTable(spark, path).boundaries().values == (day(12), day(13), day(14))


def test_maintain_registered_purges_only_member_tables(
    spark, warehouse, tmp_path, namespace
):
    function_by_table = {
        "bets": "PF",
        "visits": "pf",
        "bets_Empty": "pf",
        "other": "pf_2",
    }
    for name, function_name in function_by_table.items():
        df = make_dated_bets_df(spark, ROWS.get(name, ROWS["bets"]))
        path = write_plain_table(df, "day", f"{tmp_path}/their tables", name)
        register_table(
            spark, f"{namespace}.{name}", path, df.schema, "day", function_name
        )
    with pytest.raises(InvalidSetup, match="no tables"):
        maintain_registered(
            spark, namespace, replace(POLICY, function_name="unknown"), NOW
        )
    assert maintain_registered(spark, namespace, POLICY, NOW).rows_purged == 6

    for rows_purged in (6, 0):
        run = maintain_registered(
            spark, namespace, POLICY, NOW, log=warehouse.log, dry_run=False
        )
        assert (run.rows_purged, run.released) == (rows_purged, {})
        assert [
            spark.table(f"{namespace}.{name}").count() for name in function_by_table
        ] == [4, 2, 8, 8]
    assert RegisteredTable(spark, namespace, "visits").partitions() == {day(7), day(40)}
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in get_file_mtimes(tmp_path / "their tables")
        )
        == 22
    )


def test_catalog_maintenance_never_deletes_externally_written_files(
    spark, warehouse, tmp_path, namespace, capsys
):
    make_dated_bets_df(spark).write.saveAsTable(
        f"{namespace}.managed", partitionBy="day"
    )
    make_dated_bets_df(spark).write.saveAsTable(
        f"{namespace}.outside", partitionBy="day", path=f"{tmp_path}/catalog/elsewhere"
    )
    for name in ("managed", "outside"):
        spark.sql(
            f"ALTER TABLE {namespace}.{name} SET TBLPROPERTIES ('{FUNCTION_PROPERTY}' = 'pf')"
        )
    mtimes_before = get_file_mtimes(tmp_path / "catalog")
    policy_args = f"--unit day --ahead 4 --keep-days 5 --now {NOW.isoformat()}"
    command = [
        "maintain-in-place",
        warehouse.root,
        "db",
        "pf",
        "--namespace",
        namespace,
        *policy_args.split(),
        "--execute",
    ]
    assert main(command) == 0

    assert (
        capsys.readouterr().out.count("awaits deletion") == 6
        and get_file_mtimes(tmp_path / "catalog") == mtimes_before
    )
    assert (
        ids(spark.table(f"{namespace}.outside")),
        spark.table(f"{namespace}.managed").count(),
    ) == (RETAINED_IDS, 8)
    assert RegisteredTable(spark, namespace, "outside").partitions() == {
        day(n) for n in (4, 9, 12, 13, 14)
    }


def make_regional_bets_df(spark):
    region_expr = "explode(array('north', 'a/b=c', string(NULL))) AS region"
    return make_dated_bets_df(spark).selectExpr("*", region_expr)


@pytest.fixture
def archive_and_purge(spark, warehouse, tmp_path, namespace):
    def run():
        archive = Archive(spark, f"{tmp_path}/cold")
        policy = replace(POLICY, archive=True)
        table = RegisteredTable(spark, namespace, "bets")
        maintain_in_place(
            [table], policy, NOW, log=warehouse.log, archive=archive, dry_run=False
        )
        return archive

    return run


def test_registered_table_with_subpartitions_is_purged_and_restored(
    spark, tmp_path, namespace, archive_and_purge
):
    df = make_regional_bets_df(spark)
    name = f"{namespace}.bets"
    path = write_plain_table(df, "day", f"{tmp_path}/their tables", "bets", ["region"])
    register_table(spark, name, path, df.schema, "day", "pf", ["region"])
    archive = archive_and_purge()
    table = RegisteredTable(spark, namespace, "bets")
    assert (
        ids(spark.table(name))
        == ids(spark.read.parquet(path))
        == sorted(3 * RETAINED_IDS)
    )
    assert table.partitions() == {day(n) for n in (4, 9, 12, 13, 14)}

    assert restore_in_place(table, archive) == {None, day(1), day(3)}
    assert restore_in_place(table, archive) == set()
    assert bag(spark.table(name)) == bag(df)


def test_dropped_partitions_are_reregistered_only_if_complete(
    spark, warehouse, tmp_path, namespace, archive_and_purge
):
    name = f"{namespace}.bets"
    folder = tmp_path / "elsewhere"
    make_dated_bets_df(spark).coalesce(1).write.saveAsTable(
        name, partitionBy="day", path=str(folder)
    )
    archive, (file,) = archive_and_purge(), get_file_mtimes(folder / "day=2024-01-01")
    original_data = pq.ParquetFile(file).read()
    pq.write_table(original_data[:1], file)
    with pytest.raises(PartitionNotEmpty):
        restore_in_place(RegisteredTable(spark, namespace, "bets"), archive)
    assert ids(spark.table(name)) == RETAINED_IDS

    pq.write_table(original_data, file)
    mtimes_before = get_file_mtimes(folder)
    options = ["--namespace", namespace, "--archive-folder", f"{tmp_path}/cold"]
    assert main(["restore-in-place", warehouse.root, "db", "pf", "bets", *options]) == 0
    assert (
        bag(spark.table(name)) == bag(make_dated_bets_df(spark))
        and get_file_mtimes(folder) == mtimes_before
    )


def test_rejects_multi_location_partitions_and_non_parquet_restores(
    spark, tmp_path, namespace
):
    name = f"{namespace}.bets"
    make_regional_bets_df(spark).write.saveAsTable(
        name, "json", partitionBy=["day", "region"], path=f"{tmp_path}/elsewhere"
    )
    spark.sql(
        f"ALTER TABLE {name} ADD PARTITION (day = '2024-01-01', region = 'far') LOCATION '{tmp_path}/far'"
    )
    table = RegisteredTable(spark, namespace, "bets")
    with pytest.raises(InvalidSetup, match="several folders"):
        maintain_in_place([table], POLICY, NOW)
    with pytest.raises(InvalidSetup, match="not stored as Parquet"):
        table.drafts_of(make_regional_bets_df(spark))
