"""Data quality checks against declared schemas and unique key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType

from tideline.operators import profiling, unique_keys
from tideline.operators.conform import DeclaredColumn, conform, explode_reject_reasons
from tideline.queries import arcade
from tideline.sources.catalog import Catalog
from tideline.sources.scratch import materialize
from tideline.sources.tables import read_table

WAGER_COLUMNS_WITH_IDENTITY = [
    DeclaredColumn("row_no", LongType(), identity=True),
    *(
        column
        for column in arcade.WAGER_FEED_COLUMNS
        if column.name not in ("loaded_at", "session_id")
    ),
    DeclaredColumn("net_amount", DecimalType(20, 4), computed="stake - payout"),
]


def conform_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid feed messages conformed to a schema with default, computed and identity columns.

    Invalid messages are written to a rejects table.
    """
    valid_df, rejected_df = conform(
        arcade.read_feed(spark, sf_dir), WAGER_COLUMNS_WITH_IDENTITY, arcade.FEED_ORDER
    )
    materialize(rejected_df, "rejects")
    return valid_df


def quarantine_feed_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write messages that fail schema validation to a quarantine table and list each invalid column."""
    rejected_df = conform(
        arcade.read_feed(spark, sf_dir), arcade.WAGER_FEED_COLUMNS
    ).rejects
    return explode_reject_reasons(materialize(rejected_df, "quarantine"), "feed_id")


def duplicate_keys(
    spark: SparkSession, sf_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report values that violate the wagers' primary key. If ``strict``, raise on any violation."""
    wagers_df = read_table(spark, sf_dir, "wagers")
    if strict:
        unique_keys.require_unique(wagers_df, arcade.WAGER_KEY)
    return unique_keys.duplicate_keys(wagers_df, arcade.WAGER_KEY, "loaded_at")


def keep_first_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate wagers by key, keeping the earliest loaded row. The remaining columns, in order, break ties."""
    wagers_df = read_table(spark, sf_dir, "wagers")
    tiebreaker_cols = [
        name
        for name in wagers_df.columns
        if name not in ("loaded_at", *arcade.WAGER_KEY)
    ]
    return unique_keys.keep_first(
        wagers_df, arcade.WAGER_KEY, ["loaded_at", *tiebreaker_cols]
    )


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each column's observed nulls and lengths with its catalog definition."""
    table_names = ("wagers", "play_sessions", "ad_impressions")
    tables = {name: read_table(spark, sf_dir, name) for name in table_names}
    return profiling.profile_columns(
        tables, Catalog.at(spark, sf_dir), arcade.DATABASE, "dbo"
    )
