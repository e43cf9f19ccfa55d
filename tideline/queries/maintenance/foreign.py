"""Maintenance of tables created outside this library: adopted, catalog-registered or shared by all families."""

import contextlib
import logging
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION
from tideline.jobs import shared_table
from tideline.jobs.in_place import maintain_in_place, maintain_registered
from tideline.jobs.restoring import restore_in_place
from tideline.operators.census import partition_stats
from tideline.operators.groups import skew_safe_join, union_with_label
from tideline.operators.range_join import UPPER_BOUND
from tideline.queries import arcade, shop
from tideline.session import run_in_parallel, create_small_df
from tideline.sources.catalog import FUNCTION_KEY_COLUMNS, Catalog
from tideline.sources.layout import Table
from tideline.sources.plain_tables import (
    AdoptedTable,
    PlainTable,
    RegisteredTable,
    register_table,
    write_plain_table,
)
from tideline.sources.scratch import materialize
from tideline.sources.tables import KeyedTable
from tideline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DATE = "part_date"


def _with_date_column(table: KeyedTable) -> DataFrame:
    return table.rows.withColumn(DATE, F.col(table.key).cast("date"))


@contextlib.contextmanager
def _temp_namespace(warehouse: Warehouse) -> Iterator[str]:
    """Create a namespace and drop it on exit, so that catalog entries do not outlive their temporary files."""
    namespace = f"tideline_{uuid.uuid4().hex}"
    warehouse.spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION '{warehouse.root}/{namespace}'"
    )
    try:
        yield namespace
    finally:
        warehouse.spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def _archive_and_restore(
    table: PlainTable, read_fn: Callable[[], DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Archive and restore a table; return retained, archived and restored row counts per partition directory.

    ``read_fn`` reads the table after the archiving run and again after the restore.
    """
    archive = warehouse.archive(*arcade.PLAY)
    partition_cols = table.levels()
    policy = replace(arcade.PLAY_POLICY, archive=True)
    count_cols = ["rows_kept", "rows_archived", "rows_restored"]

    def aggregate_by_partition(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy(partition_cols).agg(*map(F.expr, agg_exprs))

    maintain_in_place(
        [table], policy, arcade.NOW, log=warehouse.log, archive=archive, dry_run=False
    )
    live_df = read_fn()
    retained_df = materialize(
        aggregate_by_partition(live_df, "count(*) AS rows_kept"), "kept"
    )
    archived_df = aggregate_by_partition(
        archive.read(Table(table.name, live_df.schema.toNullable(), DATE)),
        "count(*) AS rows_archived",
    )
    restore_in_place(table, archive)
    restored_df = aggregate_by_partition(
        read_fn(), "count(*) AS rows_restored", "sum(stake) AS stake_restored"
    )
    joined_df = skew_safe_join(
        skew_safe_join(restored_df, retained_df, partition_cols, "left"),
        archived_df,
        partition_cols,
        "left",
    )
    return joined_df.select(*partition_cols, *count_cols, "stake_restored").fillna(
        0, count_cols
    )


def adopt_partitioned_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a date-partitioned wagers table in place; return partition stats from a plain Parquet read."""
    warehouse = arcade.create_temp_warehouse(spark)
    wagers_df = _with_date_column(arcade.keyed(spark, sf_dir, "wagers"))
    path = write_plain_table(wagers_df, DATE, warehouse.root, "wagers")
    adopted_table = AdoptedTable(spark, path, "wagers")
    maintain_in_place(
        [adopted_table],
        arcade.PLAY_POLICY,
        arcade.NOW,
        log=warehouse.log,
        dry_run=False,
    )

    reloaded_table = KeyedTable(
        "wagers", spark.read.schema(wagers_df.schema).parquet(path), DATE
    )
    stats_df = partition_stats(
        reloaded_table,
        AdoptedTable(spark, path).boundaries(),
        F.expr("sum(stake) AS stake_sum"),
    )
    return stats_df.selectExpr(
        "partition_number", "date(lo) AS lo", "date(hi) AS hi", "row_count", "stake_sum"
    )


def archive_adopted_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive, purge and restore a plain Parquet table of wagers; count rows per date after each step.

    ``rows_kept`` and ``rows_restored`` come from plain Parquet reads after the purge and after the restore.
    """
    warehouse = arcade.create_temp_warehouse(spark)
    wagers_df = _with_date_column(arcade.keyed(spark, sf_dir, "wagers"))
    path = write_plain_table(wagers_df, DATE, warehouse.root, "wagers")
    reader = spark.read.schema(wagers_df.schema)
    return _archive_and_restore(
        AdoptedTable(spark, path, "wagers"), lambda: reader.parquet(path), warehouse
    )


def archive_registered_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive, purge and restore a catalog table of wagers; count rows per date and settlement status partition.

    ``rows_kept`` and ``rows_restored`` come from querying the table by name after the purge and after the restore.
    """
    warehouse = arcade.create_temp_warehouse(spark)
    subpartition_cols = ["is_settled"]
    wagers_df = _with_date_column(arcade.keyed(spark, sf_dir, "wagers")).withColumn(
        "is_settled", F.col("payout").isNotNull()
    )
    path = write_plain_table(
        wagers_df, DATE, warehouse.root, "wagers", subpartition_cols
    )
    with _temp_namespace(warehouse) as namespace:
        qualified_name = f"{namespace}.wagers"
        register_table(
            spark,
            qualified_name,
            path,
            wagers_df.schema,
            DATE,
            "pf_play",
            subpartition_cols,
        )
        table = RegisteredTable(spark, namespace, "wagers")
        return materialize(
            _archive_and_restore(table, lambda: spark.table(qualified_name), warehouse),
            "entries",
        )


def maintain_registered_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the play family's tables in the SQL catalog; count rows per table and registered partition.

    The namespace also holds a staging table and a table on another partition function, which must not change.
    """
    warehouse = arcade.create_temp_warehouse(spark)
    tables = {
        "wagers": ("pf_play", arcade.keyed(spark, sf_dir, "wagers")),
        "play_sessions": ("pf_play", arcade.keyed(spark, sf_dir, "play_sessions")),
        "play_sessions_Empty": (
            "pf_play",
            arcade.keyed(spark, sf_dir, "play_sessions"),
        ),
        "events": ("pf_events", shop.keyed(spark, sf_dir, "events")),
    }

    def write_and_register(name: str) -> None:
        function_name = tables[name][0]
        df = _with_date_column(tables[name][1])
        path = write_plain_table(df, DATE, warehouse.root, name)
        register_table(
            spark, f"{namespace}.{name}", path, df.schema, DATE, function_name
        )

    def count_partition_rows(name: str) -> DataFrame:
        partition_dates = [
            (start and start.date(),)
            for start in RegisteredTable(spark, namespace, name).partitions()
        ]
        counts_df = (
            spark.table(f"{namespace}.{name}")
            .groupBy(DATE)
            .agg(F.count("*").alias("row_count"))
        )
        return skew_safe_join(
            create_small_df(spark, partition_dates, f"{DATE} date"),
            counts_df,
            [DATE],
            "left",
        ).fillna(0)

    with _temp_namespace(warehouse) as namespace:
        run_in_parallel(spark, write_and_register, tables)
        policy = replace(arcade.PLAY_POLICY, partitions_ahead=60)
        maintain_registered(
            spark, namespace, policy, arcade.NOW, log=warehouse.log, dry_run=False
        )
        return materialize(
            union_with_label({name: count_partition_rows(name) for name in tables}),
            "partitions",
        )


def purge_shared_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all policies to the shared log table; count initial, live and archived rows per function and partition."""
    warehouse = arcade.create_temp_warehouse(spark)
    catalog = Catalog.at(spark, sf_dir)
    source_table = arcade.keyed(spark, sf_dir, "maintenance_log")
    result = shared_table.purge_shared_table(
        source_table,
        catalog,
        arcade.NOW,
        target=f"{warehouse.root}/{source_table.name}",
        log=warehouse.log,
        dry_run=False,
    )
    if result.error is not None:
        logger.error("%s", result.error)

    dfs_by_label = {
        "before": source_table.rows,
        "live": result.live,
        "archived": result.archived,
    }
    keys_df = union_with_label(
        {
            label: df.select(*FUNCTION_KEY_COLUMNS, source_table.key)
            for label, df in dfs_by_label.items()
        },
        "place",
    )
    function_id = F.col(shared_table.FUNCTION_COLUMN)
    return (
        shared_table.assign_partitions_by_function(
            source_table._replace(rows=keys_df), catalog
        )
        .groupBy(
            function_id.alias("function_id"),
            F.when(function_id.isNotNull(), F.col(PARTITION)).alias("partition_number"),
            F.col(UPPER_BOUND).alias("hi"),
        )
        .agg(
            *(
                F.expr(f"count_if(place = '{label}') AS rows_{label}")
                for label in dfs_by_label
            )
        )
    )
