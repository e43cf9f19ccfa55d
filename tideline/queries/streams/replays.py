"""Queries that replay a table in arrival order, stopping and restarting the streaming job between batches."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.names import late_table_name
from tideline.operators.census import partition_stats
from tideline.operators.conform import declared_schema
from tideline.queries import arcade
from tideline.sources.family import Family
from tideline.sources.layout import Table
from tideline.sources.tables import read_table
from tideline.sources.warehouse import Warehouse
from tideline.streaming.alerts import RunMonitor
from tideline.streaming.counters import count_stream
from tideline.streaming.ingest import divert_late_rows, ingest_unique
from tideline.streaming.replay import replay
from tideline.streaming.sliding_window import maintain_stream


def _create_empty_feed_table(warehouse: Warehouse, sf_dir: str) -> Family:
    spark = warehouse.spark
    wagers_table = Table(
        "wagers", declared_schema(arcade.WAGER_FEED_COLUMNS), "placed_at"
    )
    path = warehouse.family_path(*arcade.PLAY)
    return Family.create(
        spark, path, arcade.play_boundaries(spark, sf_dir), [wagers_table]
    )


def stream_sliding_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest wagers while maintaining their sliding window, then return the final partition stats."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = arcade.store_play_family(warehouse, sf_dir, "wagers", empty=True)
    job = partial(
        maintain_stream,
        family=family,
        table="wagers",
        policy=arcade.PLAY_POLICY,
        arrival="loaded_at",
        wall_clock=lambda: arcade.NOW,
        log=warehouse.log,
    )
    quarter_boundaries = Boundaries([datetime(2024, 4, 1), datetime(2024, 7, 1)])
    replay(
        read_table(spark, sf_dir, "wagers"),
        "loaded_at",
        warehouse.root,
        job,
        quarter_boundaries,
    )

    snapshot = family.snapshot()
    stats_df = partition_stats(
        snapshot.keyed("wagers"), snapshot.boundaries, F.expr("sum(stake) AS stake_sum")
    )
    return stats_df.drop("null_keys", "min_key", "max_key")


def stream_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into a table with a unique key and return the deduplicated wagers."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = _create_empty_feed_table(warehouse, sf_dir)
    job = partial(
        ingest_unique,
        family=family,
        table="wagers",
        columns=arcade.WAGER_FEED_COLUMNS,
        keys=arcade.WAGER_KEY,
        order=arcade.LOAD_ORDER,
    )
    replay(arcade.read_feed(spark, sf_dir), "received_at", warehouse.root, job)
    partition_number = F.col(PARTITION).alias("partition_number")
    return (
        family.snapshot()
        .placed("wagers")
        .select(*arcade.WAGER_KEY, partition_number, "feed_id", "stake", "payout")
    )


def stream_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed and return the late-arriving messages diverted because their partition had expired."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = _create_empty_feed_table(warehouse, sf_dir)
    job = partial(
        divert_late_rows,
        family=family,
        table="wagers",
        columns=arcade.WAGER_FEED_COLUMNS,
        arrival="loaded_at",
        days_to_keep=arcade.PLAY_POLICY.days_to_keep,
    )
    replay(arcade.read_feed(spark, sf_dir), "received_at", warehouse.root, job)
    return family.read(late_table_name("wagers")).select(
        "feed_id",
        "wager_id",
        "placed_at",
        "stake",
        "partition_number",
        "hi",
        "cutoff",
        "age_days",
    )


def stream_partition_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streaming wagers by partition and return the stored counters."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = arcade.store_play_family(warehouse, sf_dir, empty=True)
    measures = [
        F.expr("max(loaded_at) AS last_loaded"),
        F.expr("sum(stake) AS stake_sum"),
    ]
    job = partial(
        count_stream,
        family=family,
        counters="counters",
        key="placed_at",
        measures=measures,
    )
    wagers_df = read_table(spark, sf_dir, "wagers").select(
        "placed_at", "loaded_at", "stake"
    )
    replay(wagers_df, "loaded_at", warehouse.root, job)
    return family.read("counters").drop("lo", "hi")


def stream_unfinished_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the maintenance log and return an alert for each run that did not finish within an hour."""
    root = arcade.create_temp_warehouse(spark).root
    monitor = RunMonitor(spark, f"{root}/run_watch", deadline=timedelta(hours=1))
    replay(
        read_table(spark, sf_dir, "maintenance_log"), "insert_time", root, monitor.start
    )
    monitor.finish()
    return monitor.alerts()
