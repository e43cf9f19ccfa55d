"""Preview the effect of a retention policy. Rows expire with their whole partition, never individually.

Time boundaries may also be passed as a DataFrame with a ``boundary`` column, which is not collected to the driver.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.boundaries import Boundaries
from tideline.functions.periods import time_literal
from tideline.functions.time_keys import decode_key
from tideline.operators.census import validate_family, partition_stats
from tideline.operators.groups import union_with_label
from tideline.operators.range_join import find_last_boundaries_before
from tideline.plans.policy import retention_cutoff
from tideline.plans.slide import Slide
from tideline.sources.tables import KeyedTable


def is_expired(key: str, boundaries: Boundaries, cutoff: datetime) -> Column:
    """Return whether the row's partition ends before ``cutoff``, as a range predicate that supports pushdown."""
    return boundaries.holds(key, boundaries.expired(cutoff))


def key_to_timestamp(key: str, boundaries: Boundaries) -> Column:
    """Convert a key to a timestamp, or to null if it is an integer that does not encode a valid time."""
    return (
        decode_key(key) if boundaries.is_integer else F.col(key).cast("timestamp_ntz")
    )


def flag_expired_partitions(
    table: KeyedTable, boundaries: Boundaries, cutoff: datetime
) -> DataFrame:
    """Return ``partition_stats`` with an added ``is_expired`` column."""
    ends_before_cutoff = key_to_timestamp("hi", boundaries) < time_literal(cutoff)
    stats = partition_stats(table, boundaries)
    return stats.withColumn("is_expired", F.coalesce(ends_before_cutoff, F.lit(False)))


def _get_expiry_boundaries(
    boundaries: Boundaries | DataFrame, *cutoffs: datetime
) -> tuple[Boundaries, list[int]]:
    """Return the boundaries that determine expiry at these cutoffs, and the number of partitions expired at each."""
    if isinstance(boundaries, DataFrame):
        return find_last_boundaries_before(boundaries, cutoffs)
    return boundaries, [len(boundaries.expired(cutoff)) for cutoff in cutoffs]


def apply_retention(
    table: KeyedTable, boundaries: Boundaries | DataFrame, cutoff: datetime
) -> DataFrame:
    """Add a ``verdict`` column: expired, kept, or overdue (older than the cutoff, but in a retained partition)."""
    boundaries, _ = _get_expiry_boundaries(boundaries, cutoff)
    validate_family([table], boundaries)
    retention_status = (
        F.when(is_expired(table.key, boundaries, cutoff), "expired")
        .when(key_to_timestamp(table.key, boundaries) < time_literal(cutoff), "overdue")
        .otherwise("kept")
    )
    return table.rows.withColumn("verdict", retention_status)


def compare_retentions(
    tables: Sequence[KeyedTable],
    boundaries: Boundaries | DataFrame,
    now: datetime,
    retention_days: Sequence[int],
) -> DataFrame:
    """Summarize the expired and retained rows for each table and retention period. Each table is scanned once."""
    boundaries, counts = _get_expiry_boundaries(
        boundaries, *(retention_cutoff(now, days_kept) for days_kept in retention_days)
    )
    expired_counts = dict(zip(retention_days, counts))
    validate_family(tables, boundaries)

    def summarize_retention(key: str, days_kept: int) -> Column:
        cutoff = retention_cutoff(now, days_kept)
        expired = is_expired(key, boundaries, cutoff)
        retained_ts = F.when(~expired, key_to_timestamp(key, boundaries))
        return F.struct(
            F.lit(days_kept).alias("days_kept"),
            time_literal(cutoff).alias("cutoff"),
            F.lit(expired_counts[days_kept]).cast("long").alias("expired_count"),
            F.count_if(expired).alias("rows_expired"),
            F.count_if(~expired).alias("rows_kept"),
            F.count_if(retained_ts < time_literal(cutoff)).alias("rows_overdue"),
            F.min(retained_ts).alias("oldest_kept"),
        )

    return union_with_label(
        {
            name: _aggregate_to_rows(
                rows, (summarize_retention(key, days) for days in retention_days)
            )
            for name, rows, key in tables
        }
    )


def compare_slides(table: KeyedTable, slides: Sequence[Slide]) -> DataFrame:
    """For each sliding-window plan, count the rows it would purge and the rows its splits would move."""

    def summarize_slide(slide: Slide) -> Column:
        validate_family([table], slide.boundaries)
        new_boundaries = slide.boundaries.changed(add=slide.splits)
        split_times = [
            time_literal(new_boundaries.time_of(split))
            for split in slide.splits[:1] + slide.splits[-1:]
        ]
        first_new, last_new = split_times or [F.lit(None).cast("timestamp_ntz")] * 2
        new_partitions = [
            new_boundaries.number_of(boundary) for boundary in slide.splits
        ]
        return F.struct(
            F.lit(slide.policy.unit.name).alias("unit_name"),
            time_literal(slide.policy.cutoff(slide.now)).alias("cutoff"),
            F.lit(len(slide.expired)).cast("long").alias("expired_count"),
            F.count_if(slide.boundaries.holds(table.key, slide.expired)).alias(
                "rows_to_purge"
            ),
            F.lit(len(slide.splits)).cast("long").alias("split_count"),
            first_new.alias("first_new"),
            last_new.alias("last_new"),
            F.count_if(new_boundaries.holds(table.key, new_partitions)).alias(
                "rows_to_move"
            ),
        )

    return _aggregate_to_rows(table.rows, map(summarize_slide, slides))


def _aggregate_to_rows(rows: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    return rows.agg(F.array(*agg_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_orphaning_parents(
    parents: KeyedTable,
    children: KeyedTable,
    join_key: str,
    boundaries: Boundaries | DataFrame,
    cutoff: datetime,
    *measures: Column,
) -> DataFrame:
    """Return expiring parent rows still referenced by retained children, with ``measures`` aggregated over them.

    Children are pre-aggregated per parent, so even a heavily skewed parent adds only one row to the join.
    """
    boundaries, _ = _get_expiry_boundaries(boundaries, cutoff)
    validate_family([parents, children], boundaries)
    retained_children = children.rows.filter(
        ~is_expired(children.key, boundaries, cutoff)
    )
    expiring_parents = parents.rows.filter(is_expired(parents.key, boundaries, cutoff))
    return expiring_parents.join(
        retained_children.groupBy(join_key).agg(*measures), join_key
    )
