"""Onboard tables into managed storage and read them by time range."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.errors import InvalidSetup, TooManyBoundaries
from tideline.functions.boundaries import Boundaries, Boundary, literal_sql
from tideline.functions.names import quarantine_table_name
from tideline.functions.periods import Unit
from tideline.functions.time_keys import (
    KeyClass,
    decode_key,
    encode_key,
    time_to_key,
    key_width,
)
from tideline.sources.change import changing
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import Table
from tideline.sources.tables import KeyedTable

T = TypeVar("T")

# Default for ``max_boundaries``, enough for over a century of hourly partitions.
DEFAULT_MAX_BOUNDARIES = 1_000_000


def declare(table: KeyedTable) -> Table:
    """Return an empty table definition with the name, partition key and nullable schema of ``table``."""
    return Table(table.name, table.rows.schema.toNullable(), table.key)


def store_family(
    path: str, boundaries: Boundaries, tables: Sequence[KeyedTable]
) -> Family:
    """Create a family at ``path`` and write its tables, with separate folders per partition."""
    if not tables:
        raise InvalidSetup("the function has no tables")
    family = Family.create(
        tables[0].rows.sparkSession, path, boundaries, map(declare, tables)
    )
    with changing(family) as change:
        change.add_all({table.name: table.rows for table in tables})
    return family


def derive_initial_boundaries(
    table: KeyedTable,
    unit: Unit | str,
    ahead: int,
    max_boundaries: int = DEFAULT_MAX_BOUNDARIES,
) -> Boundaries:
    """Return a boundary at each period start, from the earliest key to ``ahead`` periods past the latest.

    Integer boundaries use the most common width among valid keys. Raises ``TooManyBoundaries`` if the range
    exceeds ``max_boundaries`` periods, since a single outlier would otherwise create a partition for each.
    """
    unit, key_col = Unit.parse(unit), F.col(table.key)
    is_integer = KeyClass.of(table.rows.schema[table.key].dataType) is not KeyClass.TIME
    timestamp_col = (
        decode_key(table.key) if is_integer else key_col.cast("timestamp_ntz")
    )
    width = key_width(key_col) if is_integer else F.lit(0)
    width_stats = (
        table.rows.select(width.alias("width"), timestamp_col.alias("moment"))
        .groupBy("width")
        .agg(
            *map(
                F.expr,
                ["count(moment) AS n", "min(moment) AS first", "max(moment) AS last"],
            )
        )
        .filter("n > 0")
        .collect()
    )
    if not width_stats:
        return Boundaries([], is_integer)
    min_time = min(row.first for row in width_stats)
    max_time = max(row.last for row in width_stats)
    if unit.ordinal(max_time) + ahead - unit.ordinal(min_time) >= max_boundaries:
        raise TooManyBoundaries(
            f"keys from {min_time} to {max_time} need too many {unit.name} partitions"
        )
    period_starts = unit.series(unit.start(min_time), unit.start(max_time, ahead))
    if not is_integer:
        return Boundaries(period_starts)
    most_common_width = max(width_stats, key=lambda row: (row.n, row.width)).width
    return Boundaries(
        [time_to_key(start, most_common_width) for start in period_starts],
        is_integer=True,
    )


def onboard(
    path: str,
    table: KeyedTable,
    unit: Unit | str,
    ahead: int,
    max_boundaries: int = DEFAULT_MAX_BOUNDARIES,
) -> Family:
    """Partition and store an unpartitioned table, using ``derive_initial_boundaries`` on its keys."""
    return store_family(
        path, derive_initial_boundaries(table, unit, ahead, max_boundaries), [table]
    )


def rekey(
    path: str,
    table: KeyedTable,
    new_key: str,
    width: int,
    max_boundaries: int = DEFAULT_MAX_BOUNDARIES,
) -> Family:
    """Normalize mixed-width integer keys to ``width`` digits and store the table partitioned by ``new_key``.

    Each distinct key starts a partition; more than ``max_boundaries`` keys raises ``TooManyBoundaries``.
    Rows whose key does not decode to a timestamp go to the quarantine table.
    """
    key_type = "int" if width <= 8 else "long"

    def add_normalized_key(df: DataFrame) -> DataFrame:
        # Exploding a single-element array stops Spark from decoding each key again for the filter.
        decoded_df = df.withColumn(new_key, F.explode(F.array(decode_key(table.key))))
        valid_df = decoded_df.filter(F.col(new_key).isNotNull())
        return valid_df.withColumn(
            new_key, encode_key(F.col(new_key), width).cast(key_type)
        )

    distinct_keys_df = (
        add_normalized_key(table.rows.select(table.key).distinct())
        .select(new_key)
        .distinct()
    )
    boundaries = Boundaries(
        (key for (key,) in distinct_keys_df.take(max_boundaries + 1)), is_integer=True
    )
    if len(boundaries.values) > max_boundaries:
        raise TooManyBoundaries(
            f"{table.name} has more than {max_boundaries} keys of width {width}"
        )
    valid_table = KeyedTable(table.name, add_normalized_key(table.rows), new_key)
    invalid_df = table.rows.filter(decode_key(table.key).isNull())
    return store_family(
        path,
        boundaries,
        [valid_table, KeyedTable(quarantine_table_name(table.name), invalid_df)],
    )


def read_range(
    snapshot: Snapshot, table: str, start: Boundary, end: Boundary
) -> DataFrame:
    """Read rows where ``start <= key < end``, with their partition number. Prunes partitions before file listing."""
    boundaries = snapshot.boundaries
    key_col = F.col(snapshot.layout.table(table).key)
    candidate_partitions = range(
        boundaries.number_of(start), boundaries.number_of(end) + 1
    )
    overlapping_partitions = [
        number for number in candidate_partitions if boundaries.lower(number) != end
    ]
    in_range = (key_col >= F.expr(literal_sql(start))) & (
        key_col < F.expr(literal_sql(end))
    )
    return snapshot.placed(table, overlapping_partitions).filter(in_range)


def read_consistently(family: Family, read_func: Callable[[Snapshot], T]) -> T:
    """Run ``read_func`` on a consistent snapshot of all tables. It must finish its Spark jobs before returning.

    No locks are taken. Files are deleted only after a commit releases them, so a read is valid if all folders in
    its snapshot are still referenced when it ends. Otherwise the read is retried, whether it succeeded or failed.
    """
    while True:
        snapshot = family.snapshot()
        try:
            result = read_func(snapshot)
        except Exception:
            if snapshot.is_intact():
                raise
        else:
            if snapshot.is_intact():
                return result
