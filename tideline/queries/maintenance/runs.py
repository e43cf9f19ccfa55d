"""Sliding-window maintenance of a single table family under each supported policy option."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.boundaries import Boundaries
from tideline.functions.periods import Unit, time_literal
from tideline.jobs.maintenance import plan_dry_run
from tideline.jobs.schedule import maintain_stored
from tideline.operators.archiving import archive_stats, read_full_history
from tideline.operators.census import (
    IncrementalTotals,
    count_rows,
    family_partitions,
    partition_stats,
)
from tideline.operators.groups import union_with_label
from tideline.operators.loading import append
from tideline.operators.space import space_used
from tideline.operators.storing import store_family
from tideline.plans.steps import PURGE_STEPS, steps_to_df
from tideline.queries import arcade, shop
from tideline.session import create_small_df
from tideline.sources.archive import ARCHIVE_NAME
from tideline.sources.scratch import materialize
from tideline.sources.tables import KeyedTable, read_table

EARLIER_RUN_TIME = datetime(2024, 7, 1)
OFF_PEAK_TIME = datetime(2024, 7, 14, 3)
ORDER_KEYS = {"orders": "o_orderkey", "lineitem": "l_orderkey"}


def maintain_family_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the planned steps and affected row counts for maintaining the play family with archiving enabled."""
    tables = arcade.read_play_tables(spark, sf_dir)
    boundaries = arcade.play_boundaries(spark, sf_dir)
    run = plan_dry_run(
        tables, boundaries, replace(arcade.PLAY_POLICY, archive=True), arcade.NOW
    )
    return steps_to_df(spark, run.steps)


def maintain_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge, merge and split the play family's partitions; return the resulting partition stats."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = arcade.store_play_family(warehouse, sf_dir, *arcade.PLAY_TABLES)
    maintain_stored(warehouse, arcade.PLAY_POLICY, arcade.NOW, dry_run=False)
    snapshot = family.snapshot()
    return family_partitions(snapshot.members(), snapshot.boundaries).drop("null_keys")


def maintain_with_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the play family, archiving all expired rows; return stats for each archive and live table."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = arcade.store_play_family(warehouse, sf_dir, *arcade.PLAY_TABLES)
    maintain_stored(
        warehouse, replace(arcade.PLAY_POLICY, archive=True), arcade.NOW, dry_run=False
    )
    snapshot = family.snapshot()
    archive = warehouse.archive(*arcade.PLAY)

    def aggregate_by_location(name: str) -> DataFrame:
        table = snapshot.layout.table(name)
        agg_exprs = [
            F.count("*").alias("row_count"),
            F.count_distinct("player_id").alias("player_count"),
            F.min(table.key).alias("min_key"),
            F.max(table.key).alias("max_key"),
        ]
        archive_stats_df = (
            archive.read(table)
            .groupBy(F.col(ARCHIVE_NAME).alias("place"))
            .agg(*agg_exprs)
        )
        return archive_stats_df.union(
            snapshot.placed(name).agg(F.lit("live"), *agg_exprs)
        )

    return union_with_label(
        {name: aggregate_by_location(name) for name in snapshot.layout.members}
    )


def maintain_with_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the wagers, load late-arriving rows, then archive again with supplemental archives enabled.

    The result has totals for each archive, each supplement and the live table, which together hold all rows.
    """
    warehouse = arcade.create_temp_warehouse(spark)
    wagers_df = read_table(spark, sf_dir, "wagers")
    family = arcade.store_play_family(warehouse, sf_dir, "wagers", empty=True)
    policy = replace(arcade.PLAY_POLICY, archive=True, supplement=True, split=False)
    is_early = F.col("loaded_at") < time_literal(EARLIER_RUN_TIME)
    for run_time, batch_df in [
        (EARLIER_RUN_TIME, wagers_df.filter(is_early)),
        (arcade.NOW, wagers_df.filter(~is_early)),
    ]:
        append(family, "wagers", batch_df)
        maintain_stored(warehouse, policy, run_time, dry_run=False)
    history_df = read_full_history(
        family.snapshot(), "wagers", warehouse.archive(*arcade.PLAY)
    )
    return history_df.groupBy(
        F.coalesce(ARCHIVE_NAME, F.lit("live")).alias("place")
    ).agg(F.count("*").alias("row_count"), F.sum("stake").alias("stake_sum"))


def maintain_integer_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the hourly, integer-keyed ad impressions; return stats for each live partition and archive."""
    warehouse = arcade.create_temp_warehouse(spark)
    impressions = arcade.keyed(spark, sf_dir, "ad_impressions")
    boundaries = arcade.ads_boundaries(spark, sf_dir)
    family = store_family(warehouse.family_path(*arcade.ADS), boundaries, [impressions])
    initial_layout = family.layout()
    maintain_stored(warehouse, arcade.ADS_POLICY, arcade.NOW, dry_run=False)

    snapshot = family.snapshot()
    charge_sum = F.expr("sum(charge) AS charge_sum")
    live_df = partition_stats(
        snapshot.keyed(impressions.name), snapshot.boundaries, charge_sum
    )
    archived_df = archive_stats(
        initial_layout, impressions.name, warehouse.archive(*arcade.ADS), charge_sum
    )
    return live_df.unionByName(archived_df, allowMissingColumns=True).selectExpr(
        "coalesce(archive_name, 'live') AS place",
        "partition_number",
        "lo",
        "hi",
        "row_count",
        "charge_sum",
    )


def maintain_order_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain orders and line items on a shared monthly sliding window; return the resulting partition stats."""
    warehouse = arcade.create_temp_warehouse(spark)
    slide = shop.MONTHLY_ORDER_SLIDE
    path = warehouse.family_path(slide.policy.db_name, slide.policy.function_name)
    tables = [shop.keyed(spark, sf_dir, name) for name in ORDER_KEYS]
    family = store_family(path, slide.boundaries, tables)
    maintain_stored(warehouse, slide.policy, slide.now, dry_run=False)

    snapshot = family.snapshot()
    stats_by_table = {
        name: partition_stats(
            snapshot.keyed(name),
            snapshot.boundaries,
            F.count_distinct(order_key).alias("order_count"),
        )
        for name, order_key in ORDER_KEYS.items()
    }
    return union_with_label(stats_by_table).select(
        "table_name",
        "partition_number",
        "lo",
        "hi",
        "row_count",
        "order_count",
        "min_key",
        "max_key",
    )


def switch_export_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge the play family via staging tables and return the audit log."""
    warehouse = arcade.create_temp_warehouse(spark)
    arcade.store_play_family(warehouse, sf_dir, *arcade.PLAY_TABLES)
    policy = replace(
        arcade.PLAY_POLICY, archive=True, via_staging=True, merge=False, split=False
    )
    maintain_stored(warehouse, policy, arcade.NOW, dry_run=False)
    return warehouse.log.read().selectExpr(
        "step_name",
        "table_name",
        "partition_number",
        "boundary_time AS boundary",
        "row_total AS row_count",
        "insert_time AS logged_at",
    )


def maintain_deferred_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the purge during peak hours, deferring merges and splits to an off-peak run days later."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = arcade.store_play_family(warehouse, sf_dir, *arcade.PLAY_TABLES)
    purge_only_policy = replace(arcade.PLAY_POLICY, merge=False, split=False)
    live_totals = IncrementalTotals(family)
    run_summaries = []
    for policy, run_time in [
        (purge_only_policy, arcade.NOW),
        (arcade.PLAY_POLICY, OFF_PEAK_TIME),
    ]:
        run = maintain_stored(warehouse, policy, run_time, dry_run=False)
        change_counts = map(
            len, (run.slide.expired, run.slide.merges, run.slide.splits)
        )
        boundary_count = len(family.layout().boundaries.values)
        row_counts = run.rows_purged, run.rows_moved, *live_totals.read()
        run_summaries.append(
            (len(run_summaries) + 1, *change_counts, boundary_count, *row_counts)
        )
    return create_small_df(
        spark,
        run_summaries,
        "run_no int, expired_count bigint, merge_count bigint, split_count bigint, "
        "boundary_count bigint, rows_purged bigint, rows_moved bigint, rows_live bigint",
    )


def maintain_daily_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a week of daily runs, each loading the newly arrived wagers and then running maintenance."""
    warehouse = arcade.create_temp_warehouse(spark)
    wagers_df = read_table(spark, sf_dir, "wagers")
    family = arcade.store_play_family(warehouse, sf_dir, "wagers", empty=True)
    run_times = Unit.DAY.series(arcade.NOW - timedelta(days=6), arcade.NOW)
    # Add a microsecond so that each batch includes rows that arrived exactly at the run time.
    batch_bounds = Boundaries(
        run_time + timedelta(microseconds=1) for run_time in run_times
    )
    batch_counts = count_rows(
        [KeyedTable("wagers", wagers_df, "loaded_at")],
        batch_bounds,
        batch_bounds.numbers,
    )["wagers"]

    live_totals = IncrementalTotals(family, "stake")
    run_summaries = []
    for batch_number, run_time in enumerate(run_times, 1):
        append(
            family,
            "wagers",
            wagers_df.filter(batch_bounds.holds("loaded_at", [batch_number])),
            load_id=run_time.isoformat(),
        )
        run = maintain_stored(warehouse, arcade.PLAY_POLICY, run_time, dry_run=False)
        change_counts = len(run.slide.merges), len(run.slide.splits)
        run_summaries.append(
            (
                run_time,
                batch_counts.get(batch_number, 0),
                run.rows_purged,
                *change_counts,
                *live_totals.read(),
            )
        )
    return create_small_df(
        spark,
        run_summaries,
        "run_time timestamp_ntz, rows_loaded bigint, rows_purged bigint, merge_count bigint, "
        "split_count bigint, rows_live bigint, stake_live decimal(29,4)",
    )


def free_expired_storage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply 30-day retention to the play family; compare the dry-run estimate with disk usage before and after."""
    warehouse = arcade.create_temp_warehouse(spark)
    policy = replace(arcade.PLAY_POLICY, days_to_keep=30, split=False)
    snapshot = arcade.store_play_family(
        warehouse, sf_dir, *arcade.PLAY_TABLES
    ).snapshot()
    dry_run_result = maintain_stored(warehouse, policy, arcade.NOW)
    space_before_df = materialize(
        space_used(snapshot).selectExpr("table_name", "bytes_stored AS bytes_before"),
        "space",
    )
    purge_steps = maintain_stored(
        warehouse, policy, arcade.NOW, dry_run=False
    ).steps_named(*PURGE_STEPS)

    table_summaries = [
        (
            table,
            sum(step.rows for step in purge_steps if step.table == table),
            sum(
                dry_run_result.expired.get(folder, 0)
                for folder in snapshot.layout.folders(table)
            ),
        )
        for table in snapshot.layout.members
    ]
    return (
        create_small_df(
            spark,
            table_summaries,
            "table_name string, rows_purged bigint, bytes_planned bigint",
        )
        .join(space_before_df, "table_name")
        .join(space_used(snapshot.family.snapshot(), count_rows=True), "table_name")
        .selectExpr(
            "table_name",
            "rows_purged",
            "rows_stored AS rows_on_disk",
            "bytes_before",
            "bytes_planned",
            "bytes_stored AS bytes_after",
            f"(bytes_before - bytes_stored) div {2**20} AS freed_mb",
        )
    )
