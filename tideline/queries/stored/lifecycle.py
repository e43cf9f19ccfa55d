"""Queries that run each step of sliding window maintenance in isolation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.names import staging_name
from tideline.functions.periods import Unit, time_literal
from tideline.operators import reshaping, switching
from tideline.operators.census import family_partitions, partition_stats
from tideline.operators.groups import union_with_label
from tideline.queries import arcade
from tideline.sources.change import changing
from tideline.sources.tables import read_table

STAGING_TABLE = staging_name("wagers")

# Wagers loaded at or after this time are still in staging, waiting to be switched in.
STAGED_SINCE = datetime(2024, 7, 8)


def truncate_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate only the play family's expired partitions, then count the removed and remaining rows."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, *arcade.PLAY_TABLES
    )
    expired_partitions = arcade.play_slide(family).expired
    removed_counts = switching.truncate_partitions(family, expired_partitions)

    snapshot = family.snapshot()
    partition_number = F.col("partition_number")
    return union_with_label(
        {
            table.name: partition_stats(table, snapshot.boundaries).select(
                partition_number,
                "hi",
                partition_number.isin(expired_partitions).alias("is_truncated"),
                snapshot.boundaries.count_of(
                    removed_counts[table.name], partition_number
                ).alias("rows_removed"),
                F.col("row_count").alias("rows_left"),
            )
            for table in snapshot.members()
        }
    )


def switch_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Switch expired wager partitions out to the staging table and return the staged rows."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    )
    switching.create_staging(family, "wagers")
    staging_table = switching.switch_out(
        family, "wagers", arcade.play_slide(family).expired
    )
    columns = [
        "wager_id",
        "placed_at",
        "loaded_at",
        "player_id",
        "stake",
        "payout",
        "remark",
    ]
    return (
        family.snapshot()
        .placed(staging_table)
        .select(F.col(PARTITION).alias("partition_number"), *columns)
    )


def switch_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Switch in the staged partitions of recent wagers, rejecting any whose target partition is not empty."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers", empty=True
    )
    switching.create_staging(family, "wagers")
    wagers_df = read_table(spark, sf_dir, "wagers")
    is_recent = F.col("loaded_at") >= time_literal(STAGED_SINCE)
    with changing(family) as change:
        change.add_all(
            {
                "wagers": wagers_df.filter(~is_recent),
                STAGING_TABLE: wagers_df.filter(is_recent),
            }
        )

    result = switching.switch_in(family, "wagers", strict=False)

    snapshot = family.snapshot()
    attempted_partitions = [*result.moved, *result.refused]
    combined_df = union_with_label(
        {
            table: snapshot.placed(table, attempted_partitions)
            for table in ("wagers", STAGING_TABLE)
        }
    )
    return combined_df.groupBy(F.col(PARTITION).alias("partition_number")).agg(
        F.when(F.col(PARTITION).isin(result.moved), "switched")
        .otherwise("refused")
        .alias("status"),
        F.expr("count_if(table_name = 'wagers') AS rows_table"),
        F.expr("count_if(table_name != 'wagers') AS rows_staging"),
        F.expr("sum(IF(table_name = 'wagers', stake, NULL)) AS stake_table"),
    )


def merge_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all but the latest of the play family's expired boundaries, without purging any rows."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, *arcade.PLAY_TABLES
    )
    slide = arcade.play_slide(family)
    reshaping.merge_boundaries(family, slide.merges)

    snapshot = family.snapshot()
    old_boundaries = slide.boundaries
    merged_partitions = [
        old_boundaries.number_of(boundary) for boundary in slide.merges
    ]
    old_number = F.when(F.col("hi").isNull(), old_boundaries.numbers[-1]).otherwise(
        old_boundaries.route("hi") - 1
    )
    stats_by_table = {
        table.name: partition_stats(
            table,
            snapshot.boundaries,
            F.count_if(old_boundaries.holds(table.key, merged_partitions)).alias(
                "rows_moved"
            ),
        )
        for table in snapshot.members()
    }
    return union_with_label(stats_by_table).select(
        "table_name",
        "partition_number",
        "lo",
        "hi",
        old_number.alias("old_number"),
        "row_count",
        "rows_moved",
    )


def split_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the play family's future partitions, moving any existing rows that fall in their ranges."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, *arcade.PLAY_TABLES
    )
    new_boundaries = arcade.play_slide(family).splits
    reshaping.split_boundaries(family, new_boundaries)

    snapshot = family.snapshot()
    is_new = F.col("partition_number").isin(
        [snapshot.boundaries.number_of(boundary) for boundary in new_boundaries]
    )
    return family_partitions(snapshot.members(), snapshot.boundaries).select(
        "table_name",
        "partition_number",
        "lo",
        "hi",
        is_new.alias("is_new"),
        "row_count",
    )


def change_partition_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert wagers from daily to weekly partitions, rewriting only those that span a Sunday boundary."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    )
    daily_boundaries = family.layout().boundaries
    weekly_boundaries = Boundaries(
        Unit.WEEK.series(datetime(2023, 12, 17), datetime(2024, 8, 11))
    )
    reshaping.replace_boundaries(family, weekly_boundaries)

    snapshot = family.snapshot()
    wagers = snapshot.keyed("wagers")
    stats_df = partition_stats(
        wagers._replace(
            rows=wagers.rows.withColumn("source", daily_boundaries.route(wagers.key))
        ),
        snapshot.boundaries,
        F.expr("count(DISTINCT source) AS source_count"),
        F.expr("sum(stake) AS stake_sum"),
    )
    return stats_df.select(
        "partition_number", "lo", "hi", "source_count", "row_count", "stake_sum"
    )
