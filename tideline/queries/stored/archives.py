"""Queries that archive partitions, restore them, and report on live and archived data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION
from tideline.jobs.maintenance import maintain
from tideline.jobs.schedule import maintain_all, build_policy_table
from tideline.operators import archiving
from tideline.operators.groups import union_with_label, union_all
from tideline.operators.storing import store_family
from tideline.plans.policy import Policy
from tideline.queries import arcade
from tideline.session import run_in_parallel, create_small_df
from tideline.sources.archive import ARCHIVE_NAME, Archive
from tideline.sources.family import Family
from tideline.sources.scratch import create_scratch_path


def _archive_and_purge(
    spark: SparkSession, sf_dir: str, table: str
) -> tuple[Family, Archive]:
    warehouse = arcade.create_temp_warehouse(spark)
    family = arcade.store_play_family(warehouse, sf_dir, table)
    archive = warehouse.archive(*arcade.PLAY)
    policy = replace(arcade.PLAY_POLICY, archive=True, split=False)
    maintain(
        family, policy, arcade.NOW, log=warehouse.log, archive=archive, dry_run=False
    )
    return family, archive


def archive_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the play family's expired partitions twice to show that the export is idempotent."""
    warehouse = arcade.create_temp_warehouse(spark)
    snapshot = arcade.store_play_family(
        warehouse, sf_dir, *arcade.PLAY_TABLES
    ).snapshot()
    archive = warehouse.archive(*arcade.PLAY)
    layout = snapshot.layout
    expired_partitions = snapshot.boundaries.expired(arcade.PLAY_CUTOFF)

    def export_twice(table: str) -> list[tuple]:
        archive_names = archiving.archive_names(layout, table, expired_partitions)
        return [
            (run_no, table, partition_number, archive_names[partition_number], status)
            for run_no in (1, 2)
            for partition_number, status in archiving.archive_partitions(
                snapshot, table, expired_partitions, archive
            ).items()
        ]

    exports_df = create_small_df(
        spark,
        [
            row
            for rows in run_in_parallel(spark, export_twice, layout.members)
            for row in rows
        ],
        "run_no int, table_name string, partition_number int, archive_name string, status string",
    )
    archived_df = union_with_label(
        {
            name: archive.read(layout.table(name)).select(ARCHIVE_NAME)
            for name in layout.members
        }
    )
    counts_df = archived_df.groupBy(F.col(ARCHIVE_NAME).alias("archive_name")).count()
    return exports_df.join(counts_df, "archive_name", "left").selectExpr(
        *exports_df.columns, "coalesce(count, 0) AS row_count"
    )


def restore_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive, purge and merge expired play session partitions, then restore them and return the full table."""
    family, archive = _archive_and_purge(spark, sf_dir, "play_sessions")
    archiving.restore_archives(family, "play_sessions", archive)

    snapshot = family.snapshot()
    archived_df = archive.read(snapshot.layout.table("play_sessions")).select(
        "session_id", ARCHIVE_NAME
    )
    return (
        snapshot.placed("play_sessions")
        .join(archived_df, "session_id", "left")
        .selectExpr(
            "session_id",
            "player_id",
            "started_at",
            "ended_at",
            "latency_ms",
            f"{PARTITION} AS partition_number",
            f"{ARCHIVE_NAME} IS NOT NULL AS was_archived",
            "device IS NOT NULL AS has_device",
            "device.platform",
            "array_size(tags) AS tag_count",
            "hex(client_state) AS state_hex",
        )
    )


def archive_to_policy_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive two families to separate cold storage paths via the scheduled job, restore them, and list the archives."""
    policies = [
        replace(arcade.PLAY_POLICY, archive=True, archive_path="cold_play"),
        replace(arcade.ADS_POLICY, archive_path="cold_ads"),
    ]
    archive_roots = {
        policy.archive_path: create_scratch_path(spark) for policy in policies
    }
    warehouse = replace(
        arcade.create_temp_warehouse(spark), archive_roots=archive_roots
    )
    arcade.store_play_family(warehouse, sf_dir, *arcade.PLAY_TABLES)
    impressions = arcade.keyed(spark, sf_dir, "ad_impressions")
    store_family(
        warehouse.family_path(*arcade.ADS),
        arcade.ads_boundaries(spark, sf_dir),
        [impressions],
    )
    if error := maintain_all(
        build_policy_table(spark, policies), warehouse, arcade.NOW, dry_run=False
    ).error:
        raise error

    def restore_family(policy: Policy) -> DataFrame:
        family_key = (policy.db_name, policy.function_name)
        archived_dfs = {}
        family = warehouse.family(*family_key)
        archive = warehouse.archive(*family_key, policy.archive_path)
        for table in family.layout().members:
            archiving.restore_archives(family, table, archive, into_occupied=True)
            archived_dfs[table] = archive.read(family.layout().table(table)).select(
                ARCHIVE_NAME, "player_id"
            )
        return union_with_label(archived_dfs).withColumn(
            "archive_path", F.lit(policy.archive_path)
        )

    return (
        union_all(run_in_parallel(spark, restore_family, policies))
        .groupBy(
            "archive_path", F.col(ARCHIVE_NAME).alias("archive_name"), "table_name"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("player_id").alias("player_count"),
        )
    )


def live_and_archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate wagers by month and game across the live table and its archives."""
    family, archive = _archive_and_purge(spark, sf_dir, "wagers")
    history_df = archiving.read_full_history(family.snapshot(), "wagers", archive)
    return history_df.groupBy(
        F.trunc("placed_at", "month").alias("month_start"), "game_code"
    ).agg(
        F.expr(f"count_if({ARCHIVE_NAME} IS NULL) AS rows_live"),
        F.expr(f"count({ARCHIVE_NAME}) AS rows_archived"),
        F.expr("count(DISTINCT player_id) AS player_count"),
        F.expr("sum(stake) AS stake_sum"),
        F.expr("sum(payout) AS payout_sum"),
    )
