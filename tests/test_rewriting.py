"""Tests for clustering, compacting and recompressing partitions, and for profiling their files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAILY_BOUNDARIES,
    ROWS,
    bag,
    make_bets_df,
    day,
    get_file_mtimes,
    store_test_family,
)
from tideline import Boundaries, KeyedTable, SortKey, append, store_family, upsert
from tideline.errors import VerificationFailed
from tideline.operators import profiling
from tideline.operators.compression import CompressionGoals, measure_codecs, recompress
from tideline.operators.reshaping import split_boundaries
from tideline.operators.rewriting import (
    cluster_partitions,
    compact_partitions,
    declare_layout,
    rewrite,
)
from tideline.operators.sorted_runs import find_overlap_groups
from tideline.session import setting, create_small_df
from tideline.sources.change import changing


@pytest.fixture
def large(spark, tmp_path):
    """Return a family with one small partition and one large, skewed partition where a third of rows are identical."""
    df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 5, pmod(xxhash64(id), 101)) AS k",
        "IF(id % 3 = 0, '', md5(string(id))) AS v",
    )
    return store_family(
        str(tmp_path), Boundaries([100], is_integer=True), [KeyedTable("t", df, "k")]
    )


def get_compression_codecs(family):
    return {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in get_file_mtimes(family.path)
    }


def read_values_per_file(family, partition, column="v"):
    """Map each file in a partition to its values of ``column``, in storage order."""
    folders = family.layout().folders("t", [partition])
    files = [
        file
        for folder in folders
        for file in get_file_mtimes(f"{family.path}/data/{folder}")
    ]
    return {file: pq.ParquetFile(file).read()[column].to_pylist() for file in files}


def test_clustered_partition_is_sorted_across_files(large):
    rows_before = bag(large.read("t"))
    other_folders = large.layout().folders("t", [2])
    cluster_partitions(
        large, "t", [1], ["k", SortKey("v", descending=True)], codec="gzip"
    )

    files = sorted(get_file_mtimes(large.path, "*.gz.parquet"))
    stored_rows = [
        (row["k"], row["v"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored_rows == sorted(
        sorted(stored_rows, reverse=True), key=lambda row: row[0]
    )
    assert max(pq.read_metadata(file).num_rows for file in files) < len(stored_rows) / 3
    positions_df = profiling.read_with_row_positions(large.snapshot(), "t", [1]).select(
        "row_pos", "k", "v"
    )
    assert bag(positions_df) == bag(
        (position, *row) for position, row in enumerate(stored_rows, 1)
    )
    assert (bag(large.read("t")), large.layout().folders("t", [2])) == (
        rows_before,
        other_folders,
    )


def test_compaction_split_and_upsert_preserve_clustering(spark, large):
    def assert_clustered():
        layout = large.layout()
        for partition in layout.partitions("t"):
            stored_values = [
                value
                for values in sorted(read_values_per_file(large, partition).values())
                for value in values
            ]
            assert stored_values == sorted(stored_values)
        cluster_partitions(large, "t", layout.boundaries.numbers, ["v"])
        assert (get_compression_codecs(large), large.layout()) == ({"ZSTD"}, layout)

    cluster_partitions(large, "t", [1, 2], ["v"])
    late_df = spark.range(1).selectExpr("7L AS k", "'8 late' AS v")
    for small_bytes in (40_000, 10**9):
        append(large, "t", late_df)
        append(large, "t", late_df)
        compact_partitions(large, "t", [1], small_bytes=small_bytes)
        assert_clustered()
    split_boundaries(large, [50])
    assert_clustered()
    upsert(large, "t", late_df, ["k"], ["v"])
    assert_clustered()


def test_compaction_merges_late_rows_only_with_overlapping_large_files(spark, large):
    cluster_partitions(large, "t", [1, 2], [SortKey("v", descending=True)])
    files_before = read_values_per_file(large, 1)
    rows_before = bag(large.read("t"))
    late_rows = [(7, "3 late"), (8, "c late")]
    for row in late_rows:
        append(large, "t", create_small_df(spark, [row], "k long, v string"))
    overlapping_files = {
        file
        for file, values in files_before.items()
        if any(values[0] > value > values[-1] for _, value in late_rows)
    }
    size_threshold = min(file.stat().st_size for file in overlapping_files)
    small_files = {
        file for file in files_before if file.stat().st_size < size_threshold
    }
    compact_partitions(large, "t", [1], small_bytes=size_threshold)

    files_after = read_values_per_file(large, 1)
    stored_values = [
        value
        for values in sorted(files_after.values(), reverse=True)
        for value in values
    ]
    assert stored_values == sorted(stored_values, reverse=True) and bag(
        large.read("t")
    ) == rows_before + bag(late_rows)
    assert (
        len(overlapping_files) == 2
        and overlapping_files.isdisjoint(files_after)
        and (set(files_before) - overlapping_files - small_files) & set(files_after)
    )


def test_compaction_skips_adjacent_sorted_runs_and_sorts_nulls_first(spark, warehouse):
    family = store_test_family(warehouse, {"t": []}, Boundaries())
    declare_layout(family, "t", ["note"])
    for notes in (
        ["c", "d"],
        [None, "a"],
        ["a", "a"],
        ["a", "c"],
        ["e", "h"],
        ["f", "f"],
        ["g", "i"],
    ):
        with setting(spark, "spark.sql.shuffle.partitions", 1):
            append(
                family, "t", make_bets_df(spark, [(0, None, note) for note in notes])
            )
    load_folders = family.layout().folders("t")
    (overlap_groups,) = find_overlap_groups(family.snapshot(), "t", [1]).values()
    indexed_groups = [
        ({*map(load_folders.index, folders)}, is_ordered)
        for folders, is_ordered in overlap_groups
    ]
    assert indexed_groups == [
        ({1}, True),
        ({2}, True),
        ({3}, True),
        ({0}, True),
        ({4, 5, 6}, False),
    ]

    compact_partitions(
        family,
        "t",
        [1],
        small_bytes=min(file.stat().st_size for file in get_file_mtimes(family.path)),
    )
    assert set(load_folders).intersection(family.layout().folders("t")) == set(
        load_folders[:4]
    )
    stored_rows = (
        profiling.read_with_row_positions(family.snapshot(), "t")
        .orderBy("row_pos")
        .collect()
    )
    assert [(row.note, row.codec) for row in stored_rows] == [
        (note, "zstd") for note in [None, *"aaaaccdeffghi"]
    ]


def test_compaction_leaves_at_most_one_small_file(spark, large):
    with changing(large) as change:
        change.add_loads("t", change.base.placed("t", [1]), F.expr("pmod(hash(v), 40)"))
        change.drop("t", change.base.layout.folders("t", [1]))
    rows_before = bag(large.read("t"))
    size_threshold = 30_000
    compact_partitions(large, "t", [1, 2], small_bytes=size_threshold)

    snapshot = large.snapshot()
    file_sizes = [
        row.length
        for row in snapshot.files(snapshot.layout.folders("t", [1])).collect()
    ]
    assert (
        1 < len(file_sizes) < 40
        and sum(size < size_threshold for size in file_sizes) <= 1
    )
    assert bag(large.read("t")) == rows_before
    compact_partitions(large, "t", [1, 2], small_bytes=size_threshold)
    assert large.layout() == snapshot.layout


def test_compaction_respects_pending_split_boundaries(large):
    with changing(large) as change:
        change.announce(range(10, 100, 10))
    rows_before = bag(large.read("t"))
    append(large, "t", large.read("t"))
    compact_partitions(large, "t", [1])
    layout = large.layout()
    assert sorted(map(layout.start_of, layout.folders("t", [1])), key=str) == [
        *range(10, 100, 10),
        None,
    ]
    assert bag(large.read("t")) == rows_before + rows_before


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.dropDuplicates(["id"]), lambda df: df.fillna("", ["note"])],
    ids=["a copy is lost", "a null becomes text"],
)
def test_rewrite_rolls_back_when_verification_fails(warehouse, damage):
    family = store_test_family(warehouse)
    state_before = family.layout(), get_file_mtimes(family.path)
    with pytest.raises(VerificationFailed, match=r"\[2\]"), changing(family) as change:
        rewrite(change, "bets", change.base.layout.folders("bets"), damage)
    assert (family.layout(), get_file_mtimes(family.path)) == state_before


def test_recompresses_only_partitions_that_meet_compression_goals(large):
    rows_before = bag(large.read("t"))
    assert (
        not recompress(large, "t", [1], CompressionGoals(min_saving=0.99))
        .first()
        .is_rewritten
    )
    assert get_compression_codecs(large) == {"SNAPPY"}

    slow_storage_goals = CompressionGoals(bytes_per_second=2**20)
    result = recompress(large, "t", [1], slow_storage_goals).first()
    assert (result.codec_before, result.codec_after, get_compression_codecs(large)) == (
        "snappy",
        "zstd",
        {"SNAPPY", "ZSTD"},
    )
    assert not recompress(large, "t", [1], slow_storage_goals).first().is_rewritten
    assert bag(large.read("t")) == rows_before


def test_recompression_savings_use_actual_file_sizes(large, monkeypatch):
    def get_partition_size():
        return sum(file.stat().st_size for file in read_values_per_file(large, 1))

    def underestimate_zstd_size(*args):
        return measure_codecs(*args).withColumn(
            "bytes", F.expr("IF(codec = 'zstd', 1, bytes)")
        )

    monkeypatch.setattr(
        "tideline.operators.compression.measure_codecs", underestimate_zstd_size
    )
    size_before = get_partition_size()
    mtimes_before = get_file_mtimes(large.path)
    assert (
        not recompress(
            large, "t", [1], CompressionGoals(min_saving=0.9, max_slowdown=99)
        )
        .first()
        .is_rewritten
    )
    assert get_file_mtimes(large.path) == mtimes_before
    result = recompress(large, "t", [1], CompressionGoals(max_slowdown=99)).first()
    assert result.size_saving == 1 - get_partition_size() / size_before > 0.1


LAYOUTS = {
    "in order": ([[None, 1, 2, 2, 3], [4, 5]], True, 0),
    "falls inside a block": ([[2, 1]], False, 0),
    "falls between blocks": ([[1, 3, 2, 4]], False, 0),
    "null after a key": ([[1, 2, None, 3]], False, 0),
    "spans touch": ([[1, 2], [2, 3], [4], [None]], True, 2),
    "one span covers two": ([[1, 9], [2, 3], [5, 6], [10]], True, 3),
}


@pytest.mark.parametrize("files, is_sorted, overlapping", LAYOUTS.values(), ids=LAYOUTS)
def test_profile_layout_reports_file_sort_order_and_overlap(
    spark, warehouse, monkeypatch, files, is_sorted, overlapping
):
    monkeypatch.setattr(profiling, "BLOCK_ROWS", 2)
    family = store_test_family(warehouse, {"bets": []}, Boundaries())
    with changing(family) as change:
        for days in files:
            change.add(
                "bets",
                make_bets_df(spark, [(0, n and day(n), "") for n in days]),
                lambda df: df.coalesce(1),
            )
    keys = [n for days in files for n in days]
    expected = (
        1,
        len(files),
        len(keys),
        len(set(keys)) == len(keys),
        is_sorted,
        overlapping,
    )
    assert bag(
        profiling.profile_layout(family.snapshot(), "bets", ["id", "at"])
    ) == bag([expected])


def test_size_estimate_uses_partition_before_active_one_even_if_empty(warehouse):
    rows_by_table = {
        "full": ROWS["bets"][:5],
        "gap": ROWS["bets"],
        "first_only": ROWS["bets"][:1],
        "none": [],
    }
    sizes_df = profiling.get_last_partition_sizes(
        store_test_family(warehouse, rows_by_table, DAILY_BOUNDARIES).snapshot()
    )
    sizes = {row[0]: row[1:] for row in sizes_df.collect()}
    assert sizes["gap"] == (12, 0, 0, 64)
    assert sizes["first_only"] == sizes["none"] == (None, 0, 0, 64)
    assert sizes["full"][:2] == (4, 1) and sizes["full"][2] > 0
