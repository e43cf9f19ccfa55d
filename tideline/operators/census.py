"""Row counts and statistics for each partition of a table or table family."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.errors import InvalidSetup
from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.names import quoted
from tideline.functions.time_keys import KeyClass
from tideline.operators.groups import union_with_label, union_all
from tideline.operators.range_join import (
    UPPER_BOUND,
    LOWER_BOUND,
    join_ranges,
    find_last_boundaries_before,
)
from tideline.plans.policy import Policy, start_of_day
from tideline.plans.slide import Slide
from tideline.plans.steps import RowCounts
from tideline.session import run_in_parallel, create_small_df
from tideline.sources.family import Family, Snapshot
from tideline.sources.tables import KeyedTable


def _with_partition_number(table: KeyedTable, boundaries: Boundaries) -> DataFrame:
    """Return the rows with their stored partition number, or derive it from the key if there is none."""
    is_stored = PARTITION in table.rows.columns
    return table.rows if is_stored else boundaries.place(table.rows, table.key)


def validate_family(tables: Sequence[KeyedTable], boundaries: Boundaries) -> None:
    """Raise if the family has no tables or a partition key is incompatible with the boundaries."""
    if not tables:
        raise InvalidSetup("the function has no tables")
    for table in tables:
        boundaries.check_key(table.rows.schema, table.key)


def partition_stats(
    table: KeyedTable,
    boundaries: Boundaries,
    *measures: Column,
    with_empty: bool = True,
) -> DataFrame:
    """Return each partition's bounds, ``row_count``, ``null_keys``, min and max keys and any ``measures``."""
    df = _with_partition_number(table, boundaries).withColumn("_is_row", F.lit(True))
    if with_empty:
        # Add an all-null placeholder row per partition so empty partitions appear without affecting aggregates.
        numbers_df = df.sparkSession.range(1, boundaries.numbers.stop, numPartitions=1)
        placeholders_df = numbers_df.selectExpr(f"int(id) AS {PARTITION}")
        df = df.unionByName(placeholders_df, allowMissingColumns=True)
    stats_df = df.groupBy(PARTITION).agg(
        F.count("_is_row").alias("row_count"),
        (F.count("_is_row") - F.count(table.key)).alias("null_keys"),
        F.min(table.key).alias("min_key"),
        F.max(table.key).alias("max_key"),
        *measures,
    )
    partition_col = F.col(PARTITION)
    bounds = [
        boundaries.lo(partition_col).alias("lo"),
        boundaries.hi(partition_col).alias("hi"),
    ]
    return stats_df.select(partition_col.alias("partition_number"), *bounds, "*").drop(
        PARTITION
    )


def family_partitions(
    tables: Sequence[KeyedTable],
    boundaries: Boundaries,
    *measures: Column,
    with_empty: bool = True,
) -> DataFrame:
    """Union the ``partition_stats`` of every table in a family, labeled by ``table_name``."""
    validate_family(tables, boundaries)
    return union_with_label(
        {
            table.name: partition_stats(
                table, boundaries, *measures, with_empty=with_empty
            )
            for table in tables
        }
    )


def joined_partitions(tables: Sequence[KeyedTable], boundaries: DataFrame) -> DataFrame:
    """Compute ``family_partitions`` from a DataFrame with a ``boundary`` column, without collecting it.

    The keys of all tables share a single ``join_ranges`` call. The boundary values, plus a null for the first
    partition, are added as placeholder keys so that empty partitions also appear for every table.
    """
    key_spec = Boundaries(
        is_integer=KeyClass.of(boundaries.schema["boundary"].dataType)
        is not KeyClass.TIME
    )
    validate_family(tables, key_spec)
    lower_bounds_df = boundaries.select("boundary").union(
        boundaries.sparkSession.sql("SELECT NULL")
    )

    def select_keys(df: DataFrame, key: str, is_row: bool) -> DataFrame:
        return df.select(
            F.col(quoted(key)).cast(key_spec.data_type).alias("key"),
            F.lit(is_row).alias("is_row"),
        )

    placeholders_df = select_keys(lower_bounds_df, "boundary", False)
    keys_df = union_with_label(
        {
            name: select_keys(df, key, True).union(placeholders_df)
            for name, df, key in tables
        }
    )
    group_cols = (
        F.col(PARTITION).alias("partition_number"),
        F.col(LOWER_BOUND).alias("lo"),
        F.col(UPPER_BOUND).alias("hi"),
    )
    return (
        join_ranges(keys_df, "key", boundaries)
        .groupBy("table_name", *group_cols)
        .agg(
            F.expr("count_if(is_row) AS row_count"),
            F.expr("count_if(is_row AND key IS NULL) AS null_keys"),
            F.expr("min(key) FILTER (WHERE is_row) AS min_key"),
            F.expr("max(key) FILTER (WHERE is_row) AS max_key"),
        )
    )


def family_stats(
    tables: Sequence[KeyedTable], boundaries: Boundaries | DataFrame
) -> DataFrame:
    """Return partition statistics with family-wide and cumulative row counts.

    ``rows_through`` is the number of the table's rows that a purge up to and including the partition
    would remove. The window functions process only one row per table and partition.
    """
    total_rows = F.sum("row_count")
    compute_stats = (
        joined_partitions if isinstance(boundaries, DataFrame) else family_partitions
    )
    return compute_stats(tables, boundaries).withColumns(
        {
            "family_rows": total_rows.over(Window.partitionBy("partition_number")),
            "rows_through": total_rows.over(
                Window.partitionBy("table_name").orderBy("partition_number")
            ),
        }
    )


def count_rows(
    tables: Sequence[KeyedTable], boundaries: Boundaries, partitions: Sequence[int]
) -> RowCounts:
    """Count the rows that unstored tables would have in the given partitions, using only their keys."""
    validate_family(tables, boundaries)
    return _collect_counts(
        {
            name: boundaries.place(df.filter(boundaries.holds(key, partitions)), key)
            for name, df, key in tables
        }
    )


def count_stored_rows(
    snapshot: Snapshot, tables: Sequence[str], partitions: Sequence[int]
) -> RowCounts:
    """Count the rows of stored tables in the given partitions, reading only file footers."""
    non_empty_tables = [
        name for name in tables if snapshot.layout.folders(name, partitions)
    ]
    counts = _collect_counts(
        {name: snapshot.placed(name, partitions) for name in non_empty_tables}
    )
    return {name: counts.get(name, {}) for name in tables}


class IncrementalTotals:
    """Incrementally computed row count and column sums across a family's member tables.

    Folders are immutable, so each read scans only those added since the previous read.
    """

    def __init__(self, family: Family, *sum_columns: str):
        self._family = family
        self._measures = [F.count("*"), *map(F.sum, sum_columns)]
        self._known: dict[str, tuple] = {}

    def read(self) -> tuple:
        """Return the row count followed by each column's sum, or None for a column with no values."""
        snapshot = self._family.snapshot()
        layout = snapshot.layout

        def scan_new_folders(table: str) -> None:
            if new_folders := [
                folder for folder in layout.folders(table) if folder not in self._known
            ]:
                df = snapshot.scan(table, new_folders)
                self._known.update(
                    snapshot.per_folder(df, new_folders, *self._measures)
                )

        run_in_parallel(self._family.spark, scan_new_folders, layout.members)
        self._known = {
            folder: self._known[folder]
            for table in layout.members
            for folder in layout.folders(table)
        }
        folder_totals = self._known.values()
        counts, *sums = (
            [row[i] for row in folder_totals if row[i] is not None]
            for i in range(len(self._measures))
        )
        return sum(counts), *(sum(values) if values else None for values in sums)


def _collect_counts(dfs_by_table: dict[str, DataFrame]) -> RowCounts:
    counts = {name: {} for name in dfs_by_table}
    if dfs_by_table:
        counts_df = union_with_label(
            {name: df.groupBy(PARTITION).count() for name, df in dfs_by_table.items()}
        )
        for name, partition_number, row_count in counts_df.collect():
            counts[name][partition_number] = row_count
    return counts


def window_stats(tables: Sequence[KeyedTable], slide: Slide) -> DataFrame:
    """Return actual and expected boundary counts, and row counts, for the window's tail, middle and head.

    A partition belongs to the zone of its upper boundary; the unbounded last partition belongs to the
    head. Comparing the tail's boundary count with the retention days is only advisory. Each table's
    row count is returned in a column named after the table.
    """
    tail_count = len(slide.expired)
    head_count = len(_head(slide))
    return _aggregate_zones(
        tables,
        slide,
        tail_count,
        len(slide.boundaries.values) - tail_count - head_count,
        head_count,
    )


def window_stats_from_table(
    tables: Sequence[KeyedTable], boundaries: DataFrame, policy: Policy, now: datetime
) -> DataFrame:
    """Compute ``window_stats`` from a DataFrame of time boundaries, collecting only the last one of each zone."""
    cutoff = policy.cutoff(now)
    zone_ends = (
        cutoff,
        max(cutoff, start_of_day(now) + timedelta.resolution),
        datetime.max,
    )
    last_boundaries, (tail, closed, total) = find_last_boundaries_before(
        boundaries, zone_ends
    )
    return _aggregate_zones(
        tables, Slide(last_boundaries, policy, now), tail, closed - tail, total - closed
    )


def _head(slide: Slide) -> set[int]:
    """Return the unexpired partitions that end after the start of today."""
    return set(slide.boundaries.times).difference(
        slide.boundaries.closed(start_of_day(slide.now)), slide.expired
    )


def _aggregate_zones(
    tables: Sequence[KeyedTable], slide: Slide, *boundary_counts: int
) -> DataFrame:
    boundaries = slide.boundaries
    policy = slide.policy
    head_partitions = _head(slide)
    validate_family(tables, boundaries)
    zones_df = create_small_df(
        tables[0].rows.sparkSession,
        zip(
            ("tail", "middle", "head"),
            boundary_counts,
            (policy.days_to_keep, None, policy.partitions_ahead),
        ),
        "zone_name string, boundary_count bigint, expected_count bigint",
    )

    def count_rows_by_zone(table: KeyedTable) -> DataFrame:
        zone = (
            F.when(boundaries.holds(table.key, slide.expired), "tail")
            .when(
                boundaries.holds(table.key, [*head_partitions, boundaries.numbers[-1]]),
                "head",
            )
            .otherwise("middle")
        )
        return table.rows.groupBy(zone.alias("zone_name")).agg(
            F.count("*").alias(table.name)
        )

    combined_df = union_all([zones_df, *map(count_rows_by_zone, tables)])
    return combined_df.groupBy("zone_name").agg(
        F.expr("max(boundary_count) AS boundary_count"),
        F.expr("max(expected_count) AS expected_count"),
        F.expr("bool_or(boundary_count = expected_count) AS is_match"),
        *(
            F.coalesce(F.sum(table.name), F.lit(0)).alias(table.name)
            for table in tables
        ),
    )
