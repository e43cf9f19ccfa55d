"""Recovery scenarios: interrupted runs, failed runs, and maintenance with concurrent reads and writes."""

import contextlib
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.audit.terms import is_step
from tideline.errors import ExportFailed, RunStopped
from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.names import staging_name
from tideline.jobs.maintenance import maintain
from tideline.jobs.schedule import maintain_stored
from tideline.operators.archiving import archive_stats, archive_names, read_archives
from tideline.operators.census import count_rows, family_partitions
from tideline.operators.conform import conform
from tideline.operators.groups import union_with_label
from tideline.operators.loading import append
from tideline.operators.storing import read_consistently
from tideline.operators.switching import create_staging
from tideline.plans.steps import PURGE_STEPS, StepName
from tideline.queries import arcade
from tideline.session import create_small_df
from tideline.sources.archive import ARCHIVE_NAME, Archive
from tideline.sources.layout import Table
from tideline.sources.tables import KeyedTable
from tideline.streaming.replay import compute_batch_boundaries

logger = logging.getLogger(__name__)

# Interrupt after the archives are written, after one table is purged, and after one table is split.
INTERRUPT_POINTS = [
    (StepName.TRUNCATE_PARTITION, "play_sessions"),
    (StepName.TRUNCATE_PARTITION, "wagers"),
    (StepName.SPLIT, "play_sessions"),
]

NUM_BATCHES = 4
PURGE_COUNT_COLUMNS = ["table_name", "partition_number", "row_count"]


def maintain_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt an archiving run three times, resuming from storage; return live and archived partition stats."""
    warehouse = arcade.create_temp_warehouse(spark)
    policy = replace(arcade.PLAY_POLICY, archive=True)
    initial_layout = arcade.store_play_family(
        warehouse, sf_dir, *arcade.PLAY_TABLES
    ).layout()
    for stop_at in [*INTERRUPT_POINTS, None]:
        with contextlib.suppress(RunStopped):
            maintain_stored(
                warehouse,
                policy,
                arcade.NOW,
                dry_run=False,
                should_stop=lambda step, table, stop_at=stop_at: (step, table)
                == stop_at,
            )

    snapshot = warehouse.family(*arcade.PLAY).snapshot()
    archive = warehouse.archive(*arcade.PLAY)
    player_count = F.count_distinct("player_id").alias("player_count")
    stats_by_location = {
        "live": family_partitions(
            snapshot.members(), snapshot.boundaries, player_count, with_empty=False
        ),
        "archive": union_with_label(
            {
                name: archive_stats(initial_layout, name, archive, player_count)
                for name in initial_layout.members
            }
        ).drop("archive_name"),
    }
    return union_with_label(stats_by_location, "place").select(
        "table_name", "place", "partition_number", "hi", "row_count", "player_count"
    )


class FailingArchive(Archive):
    """An archive that injects a file system failure when any of the given archive names is published."""

    def __init__(self, archive: Archive, failing_names: list[str]):
        super().__init__(archive.spark, archive.folder.uri)
        self._refused = failing_names

    def publish(self, draft: str, name: str, table: Table) -> None:
        # Moving a directory into itself fails on every file system.
        super().publish(
            draft, f"{draft}/{name}" if name in self._refused else name, table
        )


def export_failure_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail the last export of a purge via staging and show that its partition switch is rolled back."""
    warehouse = arcade.create_temp_warehouse(spark)
    family = arcade.store_play_family(warehouse, sf_dir, "wagers")
    create_staging(family, "wagers")
    layout = family.layout()
    nonempty_expired = sorted(
        set(arcade.play_slide(family).expired).intersection(layout.partitions("wagers"))
    )
    failing_names = list(
        archive_names(layout, "wagers", nonempty_expired[-1:]).values()
    )
    archive = FailingArchive(warehouse.archive(*arcade.PLAY), failing_names)
    policy = replace(
        arcade.PLAY_POLICY, archive=True, via_staging=True, create_staging=False
    )
    try:
        maintain(
            family,
            policy,
            arcade.NOW,
            log=warehouse.log,
            archive=archive,
            dry_run=False,
        )
    except ExportFailed as exc:
        logger.error("%s", exc)

    snapshot = family.snapshot()
    dfs_by_location = {
        "live": snapshot.placed("wagers", nonempty_expired),
        "staged": snapshot.placed(staging_name("wagers"), nonempty_expired),
        "archived": read_archives(layout, "wagers", nonempty_expired, archive).drop(
            ARCHIVE_NAME
        ),
    }
    partition_col = F.col(PARTITION)
    return (
        union_with_label(dfs_by_location, "place")
        .groupBy(partition_col.alias("partition_number"))
        .agg(
            layout.boundaries.hi(partition_col).alias("hi"),
            F.expr(
                "IF(bool_and(place = 'archived'), 'archived', 'rolled_back') AS outcome"
            ),
            *(
                F.expr(f"count_if(place = '{location}') AS rows_{location}")
                for location in dfs_by_location
            ),
            F.expr("sum(stake) AS stake_sum"),
        )
    )


def maintain_during_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the play family while one job loads the feed into it and another reads it repeatedly.

    A second run then purges rows that arrived too late for the first. The result reconciles each partition's
    initial, appended, purged (according to the log) and live row counts, with the min and max counts the reads saw.
    """
    warehouse = arcade.create_temp_warehouse(spark)
    feed_df = arcade.read_feed(spark, sf_dir)
    family = arcade.store_play_family(warehouse, sf_dir, *arcade.PLAY_TABLES)
    final_bounds = arcade.play_slide(family).outcome
    batch_bounds = compute_batch_boundaries(feed_df, "received_at", NUM_BATCHES)

    def load_batches() -> None:
        for batch_number in batch_bounds.numbers:
            batch_df = feed_df.filter(batch_bounds.holds("received_at", [batch_number]))
            append(
                family,
                "wagers",
                *conform(batch_df, arcade.WAGER_FEED_COLUMNS),
                load_id=f"feed-{batch_number}",
            )

    def run_maintenance() -> None:
        maintain_stored(warehouse, arcade.PLAY_POLICY, arcade.NOW, dry_run=False)

    with ThreadPoolExecutor() as pool:
        writers = [
            pool.submit(inheritable_thread_target(spark)(job))
            for job in (load_batches, run_maintenance)
        ]
        read_results = []
        while not read_results or not all(writer.done() for writer in writers):
            read_results.append(
                read_consistently(
                    family,
                    lambda snapshot: count_rows(
                        snapshot.members(), final_bounds, final_bounds.numbers
                    ),
                )
            )
    for writer in writers:
        writer.result()
    run_maintenance()

    expired = set(final_bounds.expired(arcade.PLAY_CUTOFF))
    observed_counts = [
        (
            table,
            partition_number,
            (
                None
                if partition_number in expired
                else row_counts[table].get(partition_number, 0)
            ),
        )
        for row_counts in read_results
        for table in row_counts
        for partition_number in final_bounds.numbers
    ]
    tables_by_kind = {
        "given": arcade.read_play_tables(spark, sf_dir),
        "appended": [
            KeyedTable(
                "wagers", conform(feed_df, arcade.WAGER_FEED_COLUMNS).rows, "placed_at"
            )
        ],
        "live": family.snapshot().members(),
    }
    counts_by_kind = {
        kind: family_partitions(tables, final_bounds, with_empty=False).select(
            *PURGE_COUNT_COLUMNS
        )
        for kind, tables in tables_by_kind.items()
    }
    counts_by_kind["purged"] = _get_logged_purges(warehouse.log.read(), final_bounds)
    counts_by_kind["seen"] = create_small_df(
        spark,
        observed_counts,
        "table_name string, partition_number int, row_count bigint",
    )
    sum_exprs = [
        f"sum(IF(kind = '{kind}', row_count, 0)) AS rows_{kind}"
        for kind in ("given", "appended", "purged", "live")
    ]
    observed_expr = "IF(kind = 'seen', row_count, NULL)"
    min_max_exprs = [
        f"min({observed_expr}) AS fewest_seen",
        f"max({observed_expr}) AS most_seen",
    ]
    upper_bound = final_bounds.hi(F.col("partition_number")).alias("hi")
    return (
        union_with_label(counts_by_kind, "kind")
        .groupBy("table_name", "partition_number")
        .agg(upper_bound, *map(F.expr, sum_exprs + min_max_exprs))
    )


def _get_logged_purges(log: DataFrame, boundaries: Boundaries) -> DataFrame:
    """Return each purge step's row count, mapped to the partition of ``boundaries`` that covers the purged one."""
    purges_df = log.filter(is_step(*PURGE_STEPS)).withColumn(
        "last_key", F.expr("boundary_time - INTERVAL 1 MICROSECOND")
    )
    return purges_df.select(
        "table_name", boundaries.route("last_key"), "row_total"
    ).toDF(*PURGE_COUNT_COLUMNS)
