"""Partition functions, retention policies and feed schema for the snapshot's ``arcade`` database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from tideline.functions.boundaries import Boundaries
from tideline.functions.periods import Unit
from tideline.operators.conform import DeclaredColumn
from tideline.operators.storing import declare, store_family
from tideline.plans.policy import Policy
from tideline.plans.slide import Slide
from tideline.sources.catalog import Catalog
from tideline.sources.family import Family
from tideline.sources.scratch import create_scratch_path
from tideline.sources.tables import KeyedTable, read_table
from tideline.sources.warehouse import Warehouse

# When the snapshot was taken.
NOW = datetime(2024, 7, 10, 12, 30)

DATABASE = "arcade"
PLAY = (DATABASE, "pf_play")
ADS = (DATABASE, "pf_ads")

PLAY_POLICY = Policy(*PLAY, Unit.DAY, days_to_keep=180, partitions_ahead=30)
ADS_POLICY = Policy(*ADS, Unit.HOUR, days_to_keep=4, partitions_ahead=12, archive=True)
PLAY_CUTOFF = PLAY_POLICY.cutoff(NOW)
PLAY_TABLES = ("play_sessions", "wagers")

PARTITIONING_KEYS = {
    "wagers": "placed_at",
    "play_sessions": "started_at",
    "ad_impressions": "time_key",
    "maintenance_log": "insert_time",
}

WAGER_KEY = ["wager_id", "placed_at"]
FEED_ORDER = ["received_at", "feed_id"]
MONEY = DecimalType(19, 4)

# Maps a raw feed message to the wager schema, keeping the message ID.
WAGER_FEED_COLUMNS = [
    DeclaredColumn("feed_id", LongType()),
    DeclaredColumn("wager_id", LongType(), required=True),
    DeclaredColumn(
        "placed_at", TimestampNTZType(), source="placed_text", required=True
    ),
    DeclaredColumn("loaded_at", TimestampNTZType(), source="received_at"),
    DeclaredColumn("player_id", LongType(), required=True),
    DeclaredColumn("session_id", LongType()),
    DeclaredColumn("game_code", StringType(), max_length=24),
    DeclaredColumn("stake", MONEY, source="stake_text", required=True),
    DeclaredColumn("payout", MONEY, source="payout_text"),
    DeclaredColumn("channel", StringType(), required=True, default="'online'"),
    DeclaredColumn("remark", StringType()),
]
LOAD_ORDER = ["loaded_at", "feed_id"]


def keyed(spark: SparkSession, sf_dir: str, table_name: str) -> KeyedTable:
    return KeyedTable(
        table_name, read_table(spark, sf_dir, table_name), PARTITIONING_KEYS[table_name]
    )


def read_play_tables(spark: SparkSession, sf_dir: str) -> list[KeyedTable]:
    return [keyed(spark, sf_dir, name) for name in PLAY_TABLES]


def read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "wager_feed")


def play_boundaries(spark: SparkSession, sf_dir: str) -> Boundaries:
    return Catalog.at(spark, sf_dir).boundaries(*PLAY)


def ads_boundaries(spark: SparkSession, sf_dir: str) -> Boundaries:
    return Catalog.at(spark, sf_dir).boundaries(*ADS)


def play_slide(family: Family) -> Slide:
    return Slide(family.layout().boundaries, PLAY_POLICY, NOW)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared storage that lasts until this process exits."""
    return Warehouse(spark, create_scratch_path(spark))


def store_play_family(
    warehouse: Warehouse, sf_dir: str, *table_names: str, empty: bool = False
) -> Family:
    """Store the given tables partitioned by ``pf_play``. With ``empty``, create them without data."""
    spark = warehouse.spark
    path = warehouse.family_path(*PLAY)
    tables = [keyed(spark, sf_dir, name) for name in table_names]
    boundaries = play_boundaries(spark, sf_dir)
    if empty:
        return Family.create(spark, path, boundaries, map(declare, tables))
    return store_family(path, boundaries, tables)
