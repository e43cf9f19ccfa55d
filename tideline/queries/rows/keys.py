"""Queries that encode, decode and profile time keys and map them to partitions and periods."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.periods import Unit, time_literal
from tideline.functions.time_keys import decode_key
from tideline.operators import calendars, keys
from tideline.queries import arcade
from tideline.sources.catalog import Catalog
from tideline.sources.scratch import materialize
from tideline.sources.tables import read_table

logger = logging.getLogger(__name__)


def decode_time_keys(
    spark: SparkSession, sf_dir: str, *, strict: bool = False
) -> DataFrame:
    """Decode each ad impression's integer key to a timestamp. Flag invalid keys, or raise if ``strict``."""
    impressions_df = read_table(spark, sf_dir, "ad_impressions").select(
        "impression_id", "time_key"
    )
    return keys.decode_keys(impressions_df, "time_key", strict)


def encode_time_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each wager's timestamp as integer keys at month, day, hour and minute granularity."""
    wagers_df = read_table(spark, sf_dir, "wagers").select("wager_id", "placed_at")
    return keys.encode_keys(wagers_df, "placed_at")


def profile_time_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each table's partition key for mixed widths, nulls and invalid values before a policy relies on it."""
    table_names = ("wagers", "play_sessions", "ad_impressions")
    return keys.profile_keys(arcade.keyed(spark, sf_dir, name) for name in table_names)


def assign_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each wager to exactly one partition and include that partition's bounds."""
    wagers_df = read_table(spark, sf_dir, "wagers").select("wager_id", "placed_at")
    return keys.assign_partitions(
        wagers_df, "placed_at", Catalog.at(spark, sf_dir).boundary_table(*arcade.PLAY)
    )


def assign_integer_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each ad impression to a partition, flagging rows that a wrong-width key misroutes or expires early."""
    impressions_df = read_table(spark, sf_dir, "ad_impressions").select(
        "impression_id", "time_key"
    )
    boundaries = Catalog.at(spark, sf_dir).boundary_table(*arcade.ADS)
    return keys.audit_integer_routing(
        impressions_df, "time_key", boundaries, arcade.ADS_POLICY.cutoff(arcade.NOW)
    )


def label_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate wagers by period in all six time units, labelling each period with its storage name."""
    totals_df = calendars.aggregate_by_period(
        arcade.keyed(spark, sf_dir, "wagers"), {"stake_sum": "stake"}
    )
    return totals_df.withColumn("stake_sum", F.col("stake_sum").cast("decimal(29,4)"))


def period_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each play session into days, weeks and months. Implausibly long intervals are rejected and reported."""
    sessions_df = read_table(spark, sf_dir, "play_sessions").select(
        "session_id", "started_at", "ended_at"
    )
    spine = calendars.period_spine(
        sessions_df, "started_at", "ended_at", [Unit.DAY, Unit.WEEK, Unit.MONTH]
    )
    if rejected_count := materialize(spine.rejected, "rejected_intervals").count():
        logger.warning(
            "%s pairs of visit and unit need too many periods and were rejected",
            rejected_count,
        )
    return spine.periods.drop("started_at", "ended_at")


def data_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing hours in each placement's ad impressions, which may indicate missed loads."""
    # Keys with fewer than ten digits have month or day granularity, so they do not identify an hour.
    hourly_df = read_table(spark, sf_dir, "ad_impressions").filter(
        F.col("time_key") >= 10**9
    )
    distinct_keys_df = hourly_df.select("placement_id", "time_key").distinct()
    gaps_df = calendars.find_period_gaps(
        distinct_keys_df, ["placement_id"], decode_key("time_key"), Unit.HOUR
    )
    return gaps_df.withColumnsRenamed(
        {"period_start": "hour_start", "next_period": "next_hour"}
    )


def dense_daily_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily totals per player within the retention window, zero-filling days without a wager."""
    placed_at = F.col("placed_at")
    tomorrow = Unit.DAY.start(arcade.NOW, ahead=1)
    retained_df = read_table(spark, sf_dir, "wagers").filter(
        (placed_at >= time_literal(arcade.PLAY_CUTOFF))
        & (placed_at < time_literal(tomorrow))
    )
    return calendars.fill_missing_days(
        retained_df, ["player_id"], "placed_at", {"stake_sum": "stake"}
    )
