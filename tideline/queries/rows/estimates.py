"""Estimates for choosing partition boundaries and sizing partitions."""

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import estimates
from tideline.queries import arcade
from tideline.sources.scratch import materialize


def approx_partition_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct players and wagers per partition and across the retention window from stored sketches."""
    columns_by_alias = {"approx_players": "player_id", "approx_wagers": "wager_id"}
    wagers = arcade.keyed(spark, sf_dir, "wagers")
    boundaries = arcade.play_boundaries(spark, sf_dir)
    sketches_df = estimates.sketch_partitions(
        wagers, boundaries, list(columns_by_alias.values())
    )
    materialized_df = materialize(sketches_df, "sketches")
    return estimates.estimate_distinct(
        materialized_df, boundaries, arcade.PLAY_CUTOFF, columns_by_alias
    )


def approx_balanced_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate boundaries that split the wagers into 32 equally sized partitions regardless of skew."""
    return estimates.balanced_boundaries(
        arcade.keyed(spark, sf_dir, "wagers"), partitions=32
    )


def approx_arrival_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the wagers' arrival delay per week, to determine when a partition is safe to close."""
    return estimates.arrival_delays(arcade.keyed(spark, sf_dir, "wagers"), "loaded_at")


def forecast_daily_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast row counts for the play family's future partitions from the days in its retention window."""
    policy = arcade.PLAY_POLICY
    tables = arcade.read_play_tables(spark, sf_dir)
    return estimates.forecast_daily_rows(
        tables, arcade.NOW.date(), policy.days_to_keep, policy.partitions_ahead
    )
