import pytest
from pyspark.sql import functions as F

from tests.support import (
    EXPIRED_ROWS,
    ROWS,
    at,
    bag,
    make_bets_df,
    day,
    get_file_mtimes,
    store_test_family,
)
from tideline import Archive, append
from tideline.errors import ExportFailed, PartitionNotEmpty, SchemaMismatch
from tideline.functions.boundaries import PARTITION
from tideline.functions.names import archive_name
from tideline.operators import archiving
from tideline.operators.reshaping import merge_boundaries
from tideline.operators.switching import truncate_partitions
from tideline.operators.verification import (
    compare_rows,
    find_mismatched_partitions,
    find_missing_rows,
)
from tideline.session import create_small_df
from tideline.sources.archive import ARCHIVE_NAME

EXPIRED_PARTITIONS = [1, 2, 3, 4]


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "cold store"))


def test_archive_names():
    assert (
        archive_name("orders", at("1996-12-01 12:00:00.0034"))
        == "orders_19961201_120000003"
    )
    assert archive_name("a b/größe", 199612) == "a_b_größe_199612"


def test_export_skips_empty_partitions_and_never_overwrites(
    spark, warehouse, archive, tmp_path
):
    snapshot = store_test_family(warehouse).snapshot()
    first_run = archiving.archive_partitions(
        snapshot, "bets", [*EXPIRED_PARTITIONS, 13], archive
    )
    assert first_run == {1: "ARCHIVE", 2: "ARCHIVE", 3: "ARCHIVE EMPTY", 4: "ARCHIVE"}
    assert bag(
        spark.read.parquet(archive.folder.uri_of("bets_20240102_000000000"))
    ) == bag(ROWS["bets"][1:3])

    mtimes_before = get_file_mtimes(tmp_path, "*")
    second_run = archiving.archive_partitions(
        snapshot, "bets", EXPIRED_PARTITIONS, archive
    )
    assert second_run == {
        **dict.fromkeys(EXPIRED_PARTITIONS, "ARCHIVE EXISTS"),
        3: "ARCHIVE EMPTY",
    }
    assert get_file_mtimes(tmp_path, "*") == mtimes_before


def test_export_is_not_published_when_verification_fails(
    warehouse, archive, monkeypatch
):
    original_write = archive.folder.write_rows
    # Simulate corruption: the nulls in partition 2 are written as empty strings.
    monkeypatch.setattr(
        archive.folder,
        "write_rows",
        lambda df, *args: original_write(df.fillna("", ["note"]), *args),
    )
    with pytest.raises(ExportFailed, match="partition 2, boundary 2024-01-02"):
        archiving.archive_partitions(
            store_test_family(warehouse).snapshot(), "bets", EXPIRED_PARTITIONS, archive
        )
    assert archive.folder.names() == ["bets_20240101_000000000"]


def test_archive_check_detects_missing_duplicate_row(spark, warehouse, archive):
    family = store_test_family(warehouse, {"größe x": ROWS["bets"]})
    assert archiving.archive_and_check_partitions(
        family.snapshot(), "größe x", EXPIRED_PARTITIONS, archive
    ) == (4, {})
    append(family, "größe x", make_bets_df(spark, ROWS["bets"][1:2]))
    assert archiving.archive_and_check_partitions(
        family.snapshot(), "größe x", EXPIRED_PARTITIONS, archive
    ) == (0, {2: 1})


def test_restores_archives_after_boundaries_are_merged(warehouse, archive):
    family = store_test_family(
        warehouse, {"bets": ROWS["bets"], "bets_2": ROWS["visits"]}
    )
    for table in family.layout().members:
        archiving.archive_partitions(
            family.snapshot(), table, EXPIRED_PARTITIONS, archive
        )
    truncate_partitions(family, EXPIRED_PARTITIONS)
    merge_boundaries(family, [day(1), day(2), day(3)])
    history_df = archiving.read_full_history(family.snapshot(), "bets", archive)
    assert bag(history_df.drop(ARCHIVE_NAME)) == bag(ROWS["bets"])

    assert archiving.restore_archives(family, "bets", archive) == [1]
    with pytest.raises(PartitionNotEmpty):
        archiving.restore_archives(family, "bets", archive)
    assert bag(family.read("bets")) == bag(ROWS["bets"])
    assert bag(archive.read(family.layout().table("bets")).drop(ARCHIVE_NAME)) == bag(
        EXPIRED_ROWS["bets"]
    )
    assert family.leftovers() == []


def test_restore_rejects_schema_mismatch(spark, warehouse, archive):
    make_bets_df(spark, ROWS["bets"]).drop("note").write.parquet(
        archive.folder.uri_of("bets_20230101_000000000")
    )
    with pytest.raises(SchemaMismatch):
        archiving.restore_archives(store_test_family(warehouse), "bets", archive)


MISMATCH_CASES = {
    "nulls swap places": ("a int, b int", (None, 1), (1, None)),
    "null against empty": ("a string", (None,), ("",)),
    "the sign of zero": ("a double", (-0.0,), (0.0,)),
    "inside an array": ("a array<int>", ([None, 1],), ([1, None],)),
    "inside a struct": ("a struct<x: int, y: int>", ({"x": 1},), ({"y": 1},)),
    "inside a map": ("a map<string, int>", ([("k", None)],), ([("k", 0)],)),
    "a nested microsecond": (
        "a array<timestamp_ntz>",
        ([day(1)],),
        ([at("2024-01-01 00:00:00.000001")],),
    ),
}


@pytest.mark.parametrize(
    "schema, row, altered", MISMATCH_CASES.values(), ids=MISMATCH_CASES
)
def test_partition_and_row_comparisons_detect_subtle_differences(
    spark, schema, row, altered
):
    source_df = create_small_df(
        spark, [(*row, 1), (*row, 2), (*row, 2)], f"{schema}, {PARTITION} int"
    )
    copy_df = create_small_df(
        spark, [(*row, 1), (*row, 2), (*altered, 2)], source_df.schema
    )
    data_schema = source_df.drop(PARTITION).schema
    assert find_mismatched_partitions(source_df, copy_df, data_schema) == [2]
    assert bag(compare_rows(source_df, copy_df, data_schema)) == bag(
        [(1, 1, 1, 0, 0, True), (2, 2, 2, 1, 1, False)]
    )
    assert (
        find_missing_rows(source_df, copy_df, data_schema).collect()
        == source_df.collect()[2:]
    )


def test_variant_columns_can_be_compared(spark):
    source_df, copy_df = (
        spark.range(1).select(
            F.parse_json(F.lit(json_text)).alias("v"), F.lit(1).alias(PARTITION)
        )
        for json_text in "12"
    )
    data_schema = source_df.drop(PARTITION).schema
    assert (
        find_mismatched_partitions(source_df, source_df, data_schema),
        find_mismatched_partitions(source_df, copy_df, data_schema),
    ) == ([], [1])
    assert not compare_rows(source_df, copy_df, data_schema).first().is_match
    assert find_missing_rows(source_df, copy_df, data_schema).first().v.toPython() == 1
