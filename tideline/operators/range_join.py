"""Assign rows to partitions from a DataFrame of boundaries, using a range join rewritten as an equi-join on buckets.

Keys are binned into buckets of about an hour. For every non-empty bucket, a small lookup table lists the partitions
that overlap it, almost always just one. Rows join that table on their bucket, and the range predicate only filters
those few candidates. Boundaries are never collected to the driver, and an outlier key or a placeholder boundary
decades away adds just one lookup entry.

To write or maintain a single family, whose boundaries are already on the driver, ``Boundaries.route`` needs no join.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.errors import InvalidSetup
from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.names import quoted
from tideline.functions.periods import time_literal
from tideline.functions.time_keys import KeyClass
from tideline.operators.groups import (
    skew_safe_join,
    max_before,
    with_window_measures,
    sum_before,
)
from tideline.sources.scratch import materialize

# Columns holding the bounds of a row's partition; null where it is unbounded.
LOWER_BOUND = "_lo"
UPPER_BOUND = "_hi"

# A bucket spans 2 ** bits microseconds (72 minutes) for time keys, or 2 ** bits values for integer keys.
TIME_BUCKET_BITS = 32
INTEGER_BUCKET_BITS = 4

# Boundaries are numbered in chunks of 2 ** CHUNK_BITS buckets, so that no partition function is sorted in one task.
CHUNK_BITS = 10


def join_ranges(
    rows: DataFrame, key: str, boundaries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``PARTITION``, ``LOWER_BOUND`` and ``UPPER_BOUND``. No rows are dropped or duplicated.

    ``boundaries`` has a ``boundary`` column, whose nulls and duplicates are ignored. If ``by`` is given, both sides
    must have those columns and each group uses its own boundaries. Groups without boundaries go to partition 1, as
    do null keys.

    The key column is read twice. The bucket lookup table is materialized in between, so Spark knows its size: it is
    broadcast if small, and otherwise the join is shuffled and adaptive query execution splits skewed buckets.
    """
    is_time = KeyClass.of(rows.schema[key].dataType) is KeyClass.TIME
    if is_time != (
        KeyClass.of(boundaries.schema["boundary"].dataType) is KeyClass.TIME
    ):
        raise InvalidSetup(f"key column {key!r} does not fit its boundaries")
    bucket_bits = TIME_BUCKET_BITS if is_time else INTEGER_BUCKET_BITS
    long_key = _key_to_long(key, is_time)
    bucket_starts = rows.select(
        *by, F.shiftleft(F.shiftright(long_key, bucket_bits), bucket_bits).alias("_at")
    )
    boundary_points = boundaries.dropna(subset="boundary").select(
        *by, _key_to_long("boundary", is_time).alias("_at"), "boundary"
    )
    lookup_df = materialize(
        _build_bucket_lookup(bucket_starts, boundary_points, by, bucket_bits), "buckets"
    )

    group_aliases = {name: f"_group_{position}" for position, name in enumerate(by)}
    join_conditions = [
        *(
            F.col(quoted(name)).eqNullSafe(F.col(alias))
            for name, alias in group_aliases.items()
        ),
        F.shiftright("_place", bucket_bits).eqNullSafe(F.col("_bucket")),
        F.coalesce(F.col(quoted(key)) >= F.col(LOWER_BOUND), F.lit(True)),
        F.coalesce(F.col(quoted(key)) < F.col(UPPER_BOUND), F.lit(True)),
    ]
    joined_df = rows.withColumn("_place", long_key).join(
        lookup_df.withColumnsRenamed(group_aliases), join_conditions, "left"
    )
    return joined_df.select(
        *map(quoted, rows.columns), PARTITION, LOWER_BOUND, UPPER_BOUND
    )


def find_last_boundaries_before(
    boundaries: DataFrame, cutoffs: Sequence[datetime]
) -> tuple[Boundaries, list[int]]:
    """Return the latest time boundary before each cutoff, and the number of distinct boundaries before each.

    This subset is enough to decide whether a row's partition ends before one of the cutoffs, so that predicate needs
    no join and can be pushed down to the scan. Only one row is collected. Integer boundaries are rejected, because
    they do not necessarily increase with the times they encode.
    """
    if KeyClass.of(boundaries.schema["boundary"].dataType) is not KeyClass.TIME:
        raise InvalidSetup(
            "only time boundaries can be narrowed down to those before given moments"
        )
    distinct_df = boundaries.select(F.col("boundary").cast("timestamp_ntz")).distinct()
    before_cutoff = [
        F.when(F.col("boundary") < time_literal(cutoff), F.col("boundary"))
        for cutoff in cutoffs
    ]
    latest, counts = distinct_df.agg(
        F.array(*map(F.max, before_cutoff)), F.array(*map(F.count, before_cutoff))
    ).first()
    return Boundaries(filter(None, latest)), counts


def _key_to_long(column: str, is_time: bool) -> Column:
    """Convert a key to a long, preserving sort order."""
    epoch_micros = f"(CAST({quoted(column)} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND"
    return F.expr(epoch_micros if is_time else f"bigint({quoted(column)})")


def _build_bucket_lookup(
    bucket_starts: DataFrame,
    boundary_points: DataFrame,
    by: Sequence[str],
    bucket_bits: int,
) -> DataFrame:
    """Return the partition containing each bucket start and each boundary, keyed by that point's ``_bucket``."""
    points = (
        bucket_starts.unionByName(boundary_points, allowMissingColumns=True)
        .groupBy(*by, "_at")
        .agg(F.max("boundary").alias(LOWER_BOUND))
    )
    is_boundary = F.col(LOWER_BOUND).isNotNull().cast("int")
    chunk = F.shiftright("_at", bucket_bits + CHUNK_BITS)
    windowed_df = with_window_measures(
        points,
        by,
        ["_at"],
        chunk,
        _passed=sum_before(is_boundary),
        _earlier=max_before(F.col(LOWER_BOUND)),
    )
    upper_bounds = windowed_df.filter(is_boundary == 1).select(
        *by,
        F.expr(f"int(_passed + 1) AS {PARTITION}"),
        F.col(LOWER_BOUND).alias(UPPER_BOUND),
    )
    partition_number = (F.col("_passed") + is_boundary + 1).cast("int").alias(PARTITION)
    bucket = F.shiftright("_at", bucket_bits).alias("_bucket")
    lower_bound = F.coalesce(LOWER_BOUND, "_earlier").alias(LOWER_BOUND)
    return skew_safe_join(
        windowed_df.select(*by, bucket, partition_number, lower_bound),
        upper_bounds,
        [*by, PARTITION],
        "left",
    )
