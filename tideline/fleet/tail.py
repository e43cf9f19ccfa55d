"""Retention reports: expired partitions, upcoming expirations and reclaimable storage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.fleet.policies import get_runnable_policies
from tideline.functions.periods import date_literal
from tideline.operators.groups import skew_safe_join, with_group_totals
from tideline.sources.catalog import PAGES_PER_MB, Catalog

SLOT_KEY = ["function_id", "partition_number"]


def compute_slot_sizes(catalog: Catalog) -> DataFrame:
    """Sum ``row_count`` and ``pages`` across member tables for each slot that has size statistics."""
    members = catalog.members.select("table_id", "function_id")
    return (
        catalog.base_sizes.join(members, "table_id")
        .groupBy(*SLOT_KEY)
        .agg(
            F.expr("sum(row_total) AS row_count"),
            F.expr("sum(in_row_pages + lob_pages) AS pages"),
        )
    )


def with_sizes(slots: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``row_count`` and ``pages`` to ``slots``, defaulting to 0 where size statistics are missing."""
    return slots.join(compute_slot_sizes(catalog), SLOT_KEY, "left").fillna(
        0, ["row_count", "pages"]
    )


def get_managed_slots(catalog: Catalog, now: datetime) -> DataFrame:
    """Return the slots of every runnable policy, joined with the policy's columns."""
    return skew_safe_join(
        catalog.slots, get_runnable_policies(catalog, now), ["function_id"]
    )


def expired_partitions(catalog: Catalog, now: datetime) -> DataFrame:
    """Return the purge and merge work list: each expired slot with its file group, row count and size."""
    expired_slots = get_managed_slots(catalog, now).filter("boundary < cutoff")
    slots_with_newest = with_group_totals(
        expired_slots, ["policy_id"], F.expr("max(boundary) AS newest")
    )
    return with_sizes(slots_with_newest, catalog).selectExpr(
        "policy_id",
        "partition_number",
        "boundary",
        "file_group_id",
        "row_count",
        f"pages div {PAGES_PER_MB} AS size_mb",
        "is_merge AND boundary < newest AS will_merge",
    )


def build_expiry_calendar(
    catalog: Catalog, now: datetime, days_ahead: int
) -> DataFrame:
    """Aggregate the partitions, rows and megabytes expiring within ``days_ahead`` days by database and date."""
    days_left = F.datediff("boundary", "cutoff") + 1
    expiring_slots = (
        get_managed_slots(catalog, now)
        .filter(days_left.between(1, days_ahead))
        .withColumn("expiry_date", F.date_add(date_literal(now), days_left))
    )
    return (
        with_sizes(expiring_slots, catalog)
        .groupBy("db_name", "expiry_date")
        .agg(
            F.expr("count(*) AS partition_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(IF(is_archive, row_count, 0)) AS rows_to_archive"),
            F.expr(f"sum(pages) div {PAGES_PER_MB} AS size_mb"),
        )
    )


def reclaimable_storage(catalog: Catalog, now: datetime) -> DataFrame:
    """Find the file groups that a merge-enabled policy uses only for expired partitions, with their sizes.

    Each policy's newest such group is retained for the boundary that is not merged. ``is_shared``
    flags groups that another function also uses.
    """
    usage = (
        get_managed_slots(catalog, now)
        .filter("is_merge")
        .groupBy("policy_id", "file_group_id")
        .agg(
            F.expr("max(partition_number) AS last_slot"),
            F.expr(
                "max(IF(boundary < cutoff, partition_number, NULL)) AS last_expired"
            ),
        )
    )
    candidates = with_group_totals(
        usage, ["policy_id"], F.expr("max(last_expired) AS tail_end")
    ).filter("last_expired IS NOT NULL AND last_slot <= tail_end")
    candidates_with_sizes = with_group_totals(
        skew_safe_join(candidates, _summarize_file_groups(catalog), ["file_group_id"]),
        ["policy_id"],
        F.expr("max(file_group_id) AS newest"),
        F.expr("sum(size_mb) - max_by(size_mb, file_group_id) AS policy_total_mb"),
    )
    return candidates_with_sizes.selectExpr(
        "policy_id",
        "file_group_id",
        "file_group_id = newest AS is_held_back",
        "is_shared",
        "file_count",
        "size_mb",
        "used_mb",
        "policy_total_mb",
    )


def find_orphaned_storage(catalog: Catalog) -> DataFrame:
    """Find file groups that have files but no slots, left behind by a merge or created for a failed split."""
    orphaned = _summarize_file_groups(catalog).filter("is_shared IS NULL")
    return orphaned.select(
        "file_group_id", "db_name", "file_group", "file_count", "size_mb", "used_mb"
    )


def _summarize_file_groups(catalog: Catalog) -> DataFrame:
    """Aggregate file counts and sizes per file group. ``is_shared`` is null if no function uses the group."""
    references = catalog.slots.select("file_group_id", "function_id")
    return (
        catalog.files.unionByName(references, allowMissingColumns=True)
        .groupBy("file_group_id")
        .agg(
            F.expr("min(lower(db_name)) AS db_name"),
            F.expr("min(file_group) AS file_group"),
            F.expr("min(function_id) < max(function_id) AS is_shared"),
            F.expr("count(file_id) AS file_count"),
            F.expr(f"coalesce(sum(size_pages div {PAGES_PER_MB}), 0) AS size_mb"),
            F.expr(f"coalesce(sum(used_pages div {PAGES_PER_MB}), 0) AS used_mb"),
        )
    )
