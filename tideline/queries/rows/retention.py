"""Queries for per-partition row statistics and the impact of retention policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import census, retention
from tideline.operators.groups import union_all
from tideline.queries import arcade, shop
from tideline.sources.catalog import Catalog

RETENTION_DAYS_OPTIONS = (7, 30, 90, 180, 1700)


def _play_boundaries_df(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Catalog.at(spark, sf_dir).boundary_table(*arcade.PLAY)


def expiring_order_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the monthly orders partitions that expire under the proposed policy, with their row counts."""
    slide = shop.MONTHLY_ORDER_SLIDE
    orders = shop.keyed(spark, sf_dir, "orders")
    stats_df = retention.flag_expired_partitions(
        orders, slide.boundaries, slide.policy.cutoff(slide.now)
    )
    return stats_df.drop("null_keys", "min_key", "max_key")


def apply_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each wager as expired, retained, or past the cutoff but in an unexpired partition."""
    wagers = arcade.keyed(spark, sf_dir, "wagers")
    boundaries_df = _play_boundaries_df(spark, sf_dir)
    classified_df = retention.apply_retention(wagers, boundaries_df, arcade.PLAY_CUTOFF)
    return classified_df.select("wager_id", "placed_at", "stake", "verdict")


def partition_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and min/max key of each ad impressions partition, including empty ones."""
    impressions = arcade.keyed(spark, sf_dir, "ad_impressions")
    return census.joined_partitions(
        [impressions], Catalog.at(spark, sf_dir).boundary_table(*arcade.ADS)
    ).drop("table_name")


def family_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return partition stats for wagers and play sessions, flagging partitions that are empty in both tables."""
    tables = arcade.read_play_tables(spark, sf_dir)
    boundaries_df = _play_boundaries_df(spark, sf_dir)
    return census.family_stats(tables, boundaries_df).drop("null_keys")


def window_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows in the tail, middle and head of the play family's sliding window, as defined by its policy."""
    tables = [arcade.keyed(spark, sf_dir, name) for name in ("wagers", "play_sessions")]
    zone_stats_df = census.window_stats_from_table(
        tables, _play_boundaries_df(spark, sf_dir), arcade.PLAY_POLICY, arcade.NOW
    )
    return zone_stats_df.withColumnsRenamed(
        {"wagers": "wager_rows", "play_sessions": "session_rows"}
    )


def retention_what_if(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare how much play family data would be purged and retained under several retention periods."""
    tables = arcade.read_play_tables(spark, sf_dir)
    boundaries_df = _play_boundaries_df(spark, sf_dir)
    return retention.compare_retentions(
        tables, boundaries_df, arcade.NOW, RETENTION_DAYS_OPTIONS
    )


def plan_mixed_unit_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the orders and events rows that would be purged or moved under yearly to hourly policies."""
    return union_all(
        retention.compare_slides(shop.keyed(spark, sf_dir, name), slides)
        for name, slides in shop.ALTERNATIVE_SLIDES.items()
    )


def purge_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the play sessions whose deletion in the next purge would leave orphaned wagers."""
    orphaning_sessions_df = retention.find_orphaning_parents(
        arcade.keyed(spark, sf_dir, "play_sessions"),
        arcade.keyed(spark, sf_dir, "wagers"),
        "session_id",
        _play_boundaries_df(spark, sf_dir),
        arcade.PLAY_CUTOFF,
        F.count("*").alias("wager_count"),
        F.sum("stake").alias("stake_sum"),
        F.max("placed_at").alias("last_placed"),
    )
    return orphaning_sessions_df.select(
        "session_id",
        "player_id",
        "started_at",
        "wager_count",
        "stake_sum",
        "last_placed",
    )
