"""Compute the target paths of pending exports across all databases and detect path collisions.

A database server names an export using only its table and boundary. Two databases or schemas that share a table name
and an archive path therefore collide: the second export is skipped as already existing, and its rows are purged
unarchived. A ``Warehouse`` stores each function's archives separately, so this only concerns policies imported from a server.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.fleet.tail import SLOT_KEY, get_managed_slots
from tideline.operators.groups import skew_safe_join, with_group_totals
from tideline.sources.catalog import Catalog

# The server's placeholder for a missing archive path, and its path separator.
NO_PATH = "NONE"
PATH_SEPARATOR = "\\"


def _archive_target_path() -> Column:
    """Concatenate path, table and boundary. The timestamp is formatted field by field to avoid time zone shifts."""
    path = F.coalesce("archive_path", F.lit(NO_PATH))
    boundary_time = F.col("boundary_time")
    time_parts = [
        extract(boundary_time) for extract in (F.year, F.month, F.day, F.hour, F.minute)
    ]
    milliseconds = F.floor(F.extract(F.lit("SECOND"), boundary_time) * 1000).cast("int")
    time_suffix = F.when(
        boundary_time.isNotNull(),
        F.format_string("%04d%02d%02d_%02d%02d%05d", *time_parts, milliseconds),
    )
    separator = F.when(path.endswith(PATH_SEPARATOR), "").otherwise(PATH_SEPARATOR)
    return F.concat(
        path,
        separator,
        "table_name",
        F.lit("_"),
        time_suffix.otherwise(F.col("boundary_int").cast("string")),
    )


def plan_archive_targets(catalog: Catalog, now: datetime) -> DataFrame:
    """Return ``target`` and ``row_count`` per archiving policy, member table and non-empty expired partition.

    ``clash_count`` is the number of other exports, under any policy, with the same target (case-insensitive).
    Targets are only computed as strings; nothing is read from or written to them.
    """
    expired_df = get_managed_slots(catalog, now).filter(
        "is_archive AND boundary < cutoff"
    )
    expired_df = expired_df.select(
        *SLOT_KEY, "policy_id", "archive_path", "boundary_time", "boundary_int"
    )
    row_counts_df = catalog.base_sizes.groupBy("table_id", "partition_number").agg(
        F.sum("row_total").alias("row_count")
    )
    members_df = catalog.members.select("table_id", "function_id", "table_name")
    exports_df = skew_safe_join(
        skew_safe_join(row_counts_df.filter("row_count > 0"), members_df, ["table_id"]),
        expired_df,
        SLOT_KEY,
    )
    targets_df = exports_df.select(
        "policy_id",
        "table_id",
        "partition_number",
        _archive_target_path().alias("target"),
        "row_count",
    )
    normalized_df = targets_df.withColumn("_folded", F.lower("target"))
    return with_group_totals(
        normalized_df, ["_folded"], F.expr("count(*) - 1 AS clash_count")
    ).drop("_folded")
