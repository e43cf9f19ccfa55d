"""Tests for file listing and for measuring the storage freed by a purge."""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tests.support import NOW, POLICY, bag, day, get_file_mtimes, store_test_family
from tideline import Warehouse, append, space_used
from tideline.audit.runs import compute_maintenance_totals
from tideline.fleet.capacity import get_last_partition_sizes
from tideline.fleet.inventory import build_warehouse_catalog
from tideline.jobs.schedule import maintain_stored
from tideline.session import create_small_df
from tideline.sources.listing import FileListing

NO_SPLIT_POLICY = replace(POLICY, split=False)


@pytest.fixture
def unmounted(spark, tmp_path):
    """Return a ViewFS URI for the test's temporary directory that only Hadoop can open."""
    mount_table = f"m{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./far", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/far"


def size(family):
    return sum(file.stat().st_size for file in get_file_mtimes(family.path))


@pytest.mark.parametrize("merge, step", [(True, "RECLAIM"), (False, "End")])
def test_purge_frees_and_logs_the_bytes_estimated_by_dry_run(
    spark, warehouse, merge, step
):
    family = store_test_family(warehouse)
    policy = replace(NO_SPLIT_POLICY, merge=merge)
    bulk_df = spark.range(40_000).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-02' AS at", "sha2(string(id), 256) AS note"
    )
    append(family, "bets", bulk_df)
    bytes_before = size(family)
    dry_run_result = maintain_stored(warehouse, policy, NOW)
    result = maintain_stored(warehouse, policy, NOW, dry_run=False)
    assert (
        result.freed_bytes
        == dry_run_result.expired_bytes
        == bytes_before - size(family)
        and dry_run_result.freed_bytes == 0
    )
    assert bag(warehouse.log.read().select("step_name", "size_mb").dropna()) == bag(
        [(step, 2)]
    )
    assert maintain_stored(warehouse, policy, NOW, dry_run=False).freed_bytes == 0


def test_run_that_does_not_own_the_files_logs_zero_freed_bytes(
    spark, warehouse, tmp_path
):
    store_test_family(warehouse)
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "inherited"))
    )
    family = copied_warehouse.family("db", "pf")
    usage_before_df = space_used(family.snapshot(), expired=[1, 2, 3, 4])
    expired_bytes = dict(
        usage_before_df.select("table_name", "bytes_expired").collect()
    )
    result = maintain_stored(copied_warehouse, NO_SPLIT_POLICY, NOW, dry_run=False)
    assert (result.freed_bytes, sum(result.released.values())) == (
        0,
        sum(expired_bytes.values()),
    )
    assert (
        compute_maintenance_totals(copied_warehouse.log.read())
        .filter("level_name = 'all'")
        .first()
        .freed_mb
        == 0
    )
    usage_after_df = space_used(family.snapshot(), count_rows=True).select(
        "table_name", "bytes_released", "rows_stored"
    )
    assert bag(usage_after_df) == bag(
        [("bets", expired_bytes["bets"], 8), ("visits", expired_bytes["visits"], 4)]
    )


def test_orphan_files_count_as_leftover_bytes_of_their_table(warehouse):
    family = store_test_family(warehouse, {"odd name": [(1, None, "")], "empty": []})
    (file,) = get_file_mtimes(family.path)
    shutil.copytree(file.parents[1], f"{file.parents[1]}0")
    usage_df = space_used(family.snapshot()).select(
        "table_name", "bytes_kept", "bytes_leftover"
    )
    assert bag(usage_df) == bag(
        [("odd name", file.stat().st_size, file.stat().st_size), ("empty", 0, 0)]
    )


@pytest.mark.parametrize("opened_by", ["tasks", "Spark's readers"])
def test_listing_reads_only_requested_footers_on_any_filesystem(
    spark, tmp_path, unmounted, opened_by
):
    root = tmp_path / "größe +%"
    codecs = ["gzip", "snappy", "uncompressed", "zstd"]
    for row_count, codec in enumerate(codecs, 1):
        spark.range(0, row_count, numPartitions=1).write.parquet(
            f"{root}/a b/{codec}", compression=codec
        )
    # Deliberately write a corrupt Parquet file.
    (root / "a b" / "spoilt").mkdir()
    (root / "a b" / "spoilt" / "part-0.parquet").write_text("half a file")
    listing = FileListing(
        spark, str(root) if opened_by == "tasks" else f"{unmounted}/{root.name}"
    )

    def make_names_df(*names):
        return create_small_df(
            spark, ((f"a b/{name}",) for name in names), "name string"
        )

    assert bag(listing.files().select("name", "length")) == bag(
        (str(file.relative_to(root)), file.stat().st_size)
        for file in get_file_mtimes(root)
    )
    assert bag(
        listing.footers(make_names_df(*codecs)).select("row_count", "codec")
    ) == bag(enumerate(codecs, 1))
    assert (
        listing.texts(make_names_df("spoilt/part-0.parquet")).first().text
        == "half a file"
    )
    with pytest.raises(PySparkException, match="Parquet|no rows"):
        listing.footers(make_names_df("spoilt")).collect()


def test_maintenance_and_size_reports_work_on_hadoop_only_filesystem(spark, unmounted):
    warehouse = Warehouse(spark, f"{unmounted}/ware house")
    store_test_family(
        warehouse,
        {"bets": [(1, day(2), ""), (2, day(8), ""), (3, day(8), ""), (4, day(9), "")]},
    )
    result = maintain_stored(warehouse, NO_SPLIT_POLICY, NOW, dry_run=False)
    assert result.freed_bytes == result.expired_bytes > 0
    sizes_df = get_last_partition_sizes(build_warehouse_catalog(warehouse, None))
    assert bag(sizes_df.select("row_count", "size_mb")) == bag([(2, 64)])
