"""Queries that write partitioned tables, then optimize and profile their file layout."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION
from tideline.functions.periods import Unit, time_literal
from tideline.functions.time_keys import encode_key, key_width
from tideline.jobs.schedule import maintain_stored
from tideline.operators import compression, loading, profiling, rewriting, storing
from tideline.operators.census import partition_stats
from tideline.operators.conform import conform
from tideline.plans.policy import start_of_day
from tideline.queries import arcade, shop
from tideline.sources.change import changing
from tideline.sources.family import Snapshot
from tideline.sources.layout import LOAD_LABEL, RANGE_START, WRITE_ID, SortKey
from tideline.sources.scratch import materialize
from tideline.sources.tables import read_table

WAGER_ORDER = [SortKey("placed_at"), SortKey("wager_id", descending=True)]

# Messages received at or after this time are treated as corrections.
CORRECTIONS_FROM = datetime(2024, 7, 4)


def _count_files_by_partition(snapshot: Snapshot, table: str) -> DataFrame:
    files_df = snapshot.files(snapshot.layout.folders(table))
    return files_df.groupBy(F.col(PARTITION).alias("partition_number")).agg(
        F.count("*").alias("file_count"), F.count_distinct(WRITE_ID).alias("load_count")
    )


def _load_month_key() -> Column:
    return encode_key(F.col("loaded_at"), 6)


def write_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write wagers to separate files per partition and return each partition's stats and file count."""
    snapshot = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    ).snapshot()
    stats_df = partition_stats(
        snapshot.keyed("wagers"),
        snapshot.boundaries,
        F.expr("sum(stake) AS stake_sum"),
        F.expr("coalesce(sum(length(remark)), 0) AS remark_chars"),
        with_empty=False,
    )
    return stats_df.join(
        _count_files_by_partition(snapshot, "wagers"), "partition_number"
    ).drop("load_count")


def read_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read about a month of stored wagers, pruning partitions outside the time range."""
    snapshot = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    ).snapshot()
    wagers_df = storing.read_range(
        snapshot, "wagers", datetime(2024, 2, 28, 6), datetime(2024, 3, 31, 2, 30)
    )
    columns = [
        "wager_id",
        "placed_at",
        "player_id",
        "game_code",
        "stake",
        "payout",
        "remark",
    ]
    return wagers_df.select(F.col(PARTITION).alias("partition_number"), *columns)


def onboard_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Onboard the unpartitioned events table, deriving weekly partition boundaries from its timestamps."""
    path = arcade.create_temp_warehouse(spark).family_path("shop", "pf_events")
    snapshot = storing.onboard(
        path, shop.keyed(spark, sf_dir, "events"), Unit.WEEK, ahead=3
    ).snapshot()
    user_count = F.count_distinct("user_id").alias("user_count")
    return partition_stats(
        snapshot.keyed("events"), snapshot.boundaries, user_count
    ).select(
        "partition_number", "lo", "hi", "row_count", "user_count", "min_key", "max_key"
    )


def rekey_integer_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rekey ad impressions to a uniform daily partition key, quarantining rows with invalid time keys."""
    impressions = arcade.keyed(spark, sf_dir, "ad_impressions")
    family = storing.rekey(
        arcade.create_temp_warehouse(spark).family_path(*arcade.ADS),
        impressions,
        "day_key",
        8,
    )
    return (
        family.read(impressions.name)
        .groupBy("day_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(key_width(F.col("time_key")) != 10).alias("off_width_rows"),
            F.count_distinct("placement_id").alias("placement_count"),
            F.sum("charge").alias("charge_sum"),
        )
    )


def cluster_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort and compress the closed wager partitions, then return their rows with storage positions."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    )
    closed_partitions = family.layout().boundaries.closed(start_of_day(arcade.NOW))
    rewriting.cluster_partitions(
        family, "wagers", closed_partitions, WAGER_ORDER, codec="zstd"
    )
    wagers_df = profiling.read_with_row_positions(
        family.snapshot(), "wagers", closed_partitions
    )
    return wagers_df.select(
        F.col(PARTITION).alias("partition_number"), "row_pos", "placed_at", "wager_id"
    )


def compact_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load wagers in monthly batches, then compact the small files created by late-arriving data."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers", empty=True
    )
    with changing(family) as change:
        change.add_loads(
            "wagers", read_table(spark, sf_dir, "wagers"), _load_month_key()
        )
    snapshot_before = family.snapshot()
    files_before_df = materialize(
        _count_files_by_partition(snapshot_before, "wagers"), "files"
    ).withColumnRenamed("file_count", "files_before")

    rewriting.compact_partitions(
        family, "wagers", snapshot_before.layout.reloaded("wagers")
    )

    snapshot_after = family.snapshot()
    stake_sum = F.expr("sum(stake) AS stake_sum")
    return (
        partition_stats(
            snapshot_after.keyed("wagers"),
            snapshot_after.boundaries,
            stake_sum,
            with_empty=False,
        )
        .join(files_before_df, "partition_number")
        .join(
            _count_files_by_partition(snapshot_after, "wagers").drop("load_count"),
            "partition_number",
        )
        .selectExpr(
            "partition_number",
            "load_count",
            "load_count > 1 AS was_compacted",
            "row_count",
            "stake_sum",
            "files_before",
            "file_count AS files_after",
        )
    )


def keep_declared_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declare a sort order and codec once, then return the wagers as stored after append, upsert, maintenance and compaction."""
    warehouse = arcade.create_temp_warehouse(spark)
    feed_df = arcade.read_feed(spark, sf_dir)
    family = arcade.store_play_family(warehouse, sf_dir, "wagers", empty=True)
    rewriting.declare_layout(family, "wagers", WAGER_ORDER, codec="zstd")
    loading.append(family, "wagers", read_table(spark, sf_dir, "wagers"))

    is_correction = F.col("received_at") >= time_literal(CORRECTIONS_FROM)
    loading.append(
        family,
        "wagers",
        *conform(feed_df.filter(~is_correction), arcade.WAGER_FEED_COLUMNS)
    )
    corrections_df, rejected_df = conform(
        feed_df.filter(is_correction), arcade.WAGER_FEED_COLUMNS
    )
    loading.upsert(
        family, "wagers", corrections_df, ["wager_id"], arcade.LOAD_ORDER, rejected_df
    )
    maintain_stored(warehouse, arcade.PLAY_POLICY, arcade.NOW, dry_run=False)
    rewriting.compact_partitions(family, "wagers", family.layout().reloaded("wagers"))

    wagers_df = profiling.read_with_row_positions(family.snapshot(), "wagers")
    return wagers_df.select(
        F.col(PARTITION).alias("partition_number"),
        "row_pos",
        "placed_at",
        "wager_id",
        "codec",
    )


def profile_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each partition's key uniqueness, sort order and overlaps after monthly loads in arrival order."""

    def repartition_by_load(df: DataFrame) -> DataFrame:
        # Each file is written by a single task. That limit applies only to this layout; profiling is parallelized by block.
        repartitioned_df = df.repartition(LOAD_LABEL, RANGE_START)
        return repartitioned_df.sortWithinPartitions(
            LOAD_LABEL, RANGE_START, "loaded_at", "placed_at"
        )

    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers", empty=True
    )
    with changing(family) as change:
        change.add_loads(
            "wagers",
            read_table(spark, sf_dir, "wagers"),
            _load_month_key(),
            repartition_by_load,
        )
    return profiling.profile_layout(family.snapshot(), "wagers", arcade.WAGER_KEY)


def stored_partition_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each stored table's next partition size from the files of its last completed partition."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, *arcade.PLAY_TABLES
    )
    return profiling.get_last_partition_sizes(family.snapshot())


def choose_partition_compression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each codec on every closed wager partition and rewrite the partitions that compress better."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    )
    closed_partitions = family.layout().boundaries.closed(start_of_day(arcade.NOW))
    return compression.recompress(family, "wagers", closed_partitions)
