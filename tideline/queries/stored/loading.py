"""Queries that load the raw feed into the stored wagers table."""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.errors import ConstraintViolated
from tideline.operators import loading
from tideline.operators.census import partition_stats
from tideline.operators.conform import conform
from tideline.operators.groups import skew_safe_join
from tideline.operators.sifting import split_by_bloom_filter
from tideline.operators.switching import create_staging, switch_in
from tideline.operators.unique_keys import count_duplicate_keys
from tideline.queries import arcade
from tideline.session import run_in_parallel, create_small_df
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import WRITE_ID, write_id_of
from tideline.sources.scratch import materialize
from tideline.sources.tables import KeyedTable, read_table

logger = logging.getLogger(__name__)


def _sum_amounts_by_partition(
    snapshot: Snapshot, *measures: Column, with_empty: bool
) -> DataFrame:
    wagers = KeyedTable(
        "wagers",
        snapshot.scan("wagers", snapshot.layout.folders("wagers")),
        "placed_at",
    )
    sums = F.expr("sum(stake) AS stake_sum"), F.expr("sum(payout) AS payout_sum")
    return partition_stats(
        wagers, snapshot.boundaries, *sums, *measures, with_empty=with_empty
    )


def load_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append valid feed messages to wagers, quarantine invalid ones, and return per-partition totals."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    )
    valid_df, rejected_df = conform(
        arcade.read_feed(spark, sf_dir), arcade.WAGER_FEED_COLUMNS
    )
    folders = loading.append(
        family, "wagers", valid_df, rejected_df, load_id="wager_feed"
    ).folders
    is_added = F.col(WRITE_ID).isin(sorted(set(map(write_id_of, folders))))
    rows_added = F.count_if(is_added).alias("rows_added")
    return _sum_amounts_by_partition(
        family.snapshot(), rows_added, with_empty=False
    ).select(
        "partition_number", "hi", "rows_added", "row_count", "stake_sum", "payout_sum"
    )


def upsert_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest message for each wager, matching across all partitions, and return per-partition totals."""
    family = arcade.store_play_family(
        arcade.create_temp_warehouse(spark), sf_dir, "wagers"
    )
    valid_df, rejected_df = conform(
        arcade.read_feed(spark, sf_dir), arcade.WAGER_FEED_COLUMNS
    )
    result = loading.upsert(
        family,
        "wagers",
        valid_df,
        ["wager_id"],
        arcade.LOAD_ORDER,
        rejected_df,
        "wager_feed",
    )

    snapshot = family.snapshot()
    added_counts_df = result.added.groupBy(
        snapshot.boundaries.route("placed_at").alias("partition_number")
    ).count()
    return (
        _sum_amounts_by_partition(snapshot, with_empty=True)
        .join(added_counts_df, "partition_number", "left")
        .select(
            "partition_number",
            snapshot.boundaries.count_of(
                result.removed, F.col("partition_number")
            ).alias("rows_removed"),
            F.expr("coalesce(count, 0) AS rows_added"),
            "row_count",
            "stake_sum",
            "payout_sum",
        )
        .filter("row_count > 0 OR rows_removed > 0")
    )


def load_under_unique_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three loads against a table that ignores duplicate keys and one that rejects them, and report the results.

    Wagers with unique keys are switched in from staging, those with duplicate keys are appended, and the feed is loaded last.
    """
    wagers_df = read_table(spark, sf_dir, "wagers")
    duplicate_keys_df = materialize(
        count_duplicate_keys(wagers_df, arcade.WAGER_KEY), "repeated_keys"
    )
    candidates_df, unique_df = split_by_bloom_filter(
        wagers_df, duplicate_keys_df, arcade.WAGER_KEY
    )
    candidates_df = materialize(candidates_df, "suspects")
    loads = [
        (
            _load_via_staging,
            unique_df.union(
                skew_safe_join(
                    candidates_df, duplicate_keys_df, arcade.WAGER_KEY, "left_anti"
                )
            ),
        ),
        (
            loading.append,
            skew_safe_join(
                candidates_df, duplicate_keys_df, arcade.WAGER_KEY, "left_semi"
            ),
        ),
        (
            loading.load_raw,
            conform(arcade.read_feed(spark, sf_dir), arcade.WAGER_FEED_COLUMNS).rows,
        ),
    ]
    input_counts = run_in_parallel(spark, lambda load: load[1].count(), loads)

    def run_loads(on_duplicate: str) -> Iterator[tuple]:
        family = arcade.store_play_family(
            arcade.create_temp_warehouse(spark), sf_dir, "wagers", empty=True
        )
        loading.declare_unique_key(
            family,
            "wagers",
            arcade.WAGER_KEY,
            on_duplicate == "ignore",
            ["loaded_at", "stake"],
        )
        for index, (load_func, df) in enumerate(loads):
            try:
                status, rows_added = (
                    "loaded",
                    load_func(Family(spark, family.path), "wagers", df).rows,
                )
            except ConstraintViolated as error:
                logger.error("load %s was refused: %s", index + 1, error)
                status, rows_added = "refused", 0
            totals = family.read("wagers").agg(F.count("*"), F.sum("stake")).first()
            yield on_duplicate, index + 1, status, input_counts[
                index
            ], rows_added, *totals

    results = run_in_parallel(
        spark, lambda on_duplicate: list(run_loads(on_duplicate)), ["ignore", "refuse"]
    )
    return create_small_df(
        spark,
        [result for table_results in results for result in table_results],
        "on_duplicate string, load_no int, status string, rows_offered bigint, rows_added bigint, "
        "row_count bigint, stake_sum decimal(29,4)",
    )


def _load_via_staging(
    family: Family, table: str, rows: DataFrame
) -> loading.LoadResult:
    result = loading.append(family, create_staging(family, table), rows)
    switch_in(family, table)
    return result
