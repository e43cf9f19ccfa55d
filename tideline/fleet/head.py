"""Future partition planning: boundary coverage, pending splits and boundary gaps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.fleet.capacity import get_last_partition_sizes
from tideline.fleet.policies import get_runnable_policies
from tideline.fleet.tail import with_sizes
from tideline.functions.names import storage_names
from tideline.functions.periods import (
    add_units,
    date_literal,
    ordinal_start,
    period_label,
    time_literal,
    unit_ordinal,
    units_between,
)
from tideline.functions.time_keys import decode_key, encode_key, key_width
from tideline.operators.groups import skew_safe_join, next_row, with_window_measures
from tideline.plans.policy import PLACEHOLDER_OFFSET, start_of_day
from tideline.sources.catalog import PAGES_PER_MB, Catalog


def latest_boundary_aggregates(now: datetime) -> list[Column]:
    """Return the ``newest`` and ``last_boundary`` aggregates for boundaries ranked newest first by ``place``."""
    newest, second_newest = (
        F.expr(f"max(IF(place = {rank}, boundary, NULL))") for rank in (1, 2)
    )
    last_boundary = F.when(
        newest <= time_literal(now + PLACEHOLDER_OFFSET), newest
    ).otherwise(second_newest)
    return [newest.alias("newest"), last_boundary.alias("last_boundary")]


def _get_latest_boundaries(catalog: Catalog, now: datetime) -> DataFrame:
    """Return each function's boundary counts, ``newest`` boundary and non-placeholder ``last_boundary``.

    Spark applies the top-two window limit within each task before the shuffle, so a function with
    many boundaries never sends them all to a single task.
    """
    valid_key = F.when(decode_key("boundary_int").isNotNull(), F.col("boundary_int"))
    boundaries = catalog.slots.groupBy("function_id", "boundary").agg(
        F.min(valid_key).alias("key")
    )
    counts = boundaries.groupBy("function_id").agg(
        F.count("boundary").alias("boundary_count"),
        F.count_if(F.col("boundary") > time_literal(start_of_day(now))).alias(
            "head_count"
        ),
        key_width(F.min("key")).alias("key_width"),
    )
    rank = F.row_number().over(
        Window.partitionBy("function_id").orderBy(F.desc("boundary"))
    )
    latest = (
        boundaries.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("function_id")
        .agg(*latest_boundary_aggregates(now))
    )
    return latest.join(counts, "function_id", "left")


def with_latest_boundaries(
    policies: DataFrame, catalog: Catalog, now: datetime
) -> DataFrame:
    """Join resolved policies to their function's latest boundaries and apply ``with_due_count``."""
    return with_due_count(
        policies.join(_get_latest_boundaries(catalog, now), "function_id", "left"), now
    )


def with_due_count(policies: DataFrame, now: datetime) -> DataFrame:
    """Add the number of due boundaries to resolved policies that have the ``latest_boundary_aggregates`` columns.

    New boundaries are ``anchor`` plus 1 to ``steps`` units. Only a placeholder can already exist
    among them, and it is excluded from ``due_count``.
    """
    unit = F.col("unit")
    period = F.col("period")
    last_boundary = F.col("last_boundary")
    anchor = F.col("anchor")
    newest = F.col("newest")
    steps = F.col("steps")
    start = F.when(
        last_boundary > time_literal(start_of_day(now)), last_boundary
    ).otherwise(ordinal_start(period + 1, unit))
    steps_to_newest = F.col("steps_to_newest")
    includes_placeholder = steps_to_newest.between(1, steps) & (
        add_units(anchor, steps_to_newest, unit) == newest
    )
    return (
        policies.withColumn("period", unit_ordinal(time_literal(now), unit))
        .withColumns(
            {"anchor": start, "target_period": period + F.col("num_future_partitions")}
        )
        .withColumn(
            "steps",
            F.greatest(F.col("target_period") - unit_ordinal(anchor, unit), F.lit(0)),
        )
        .withColumn("steps_to_newest", units_between(anchor, newest, unit))
        .withColumn(
            "due_count", F.when(includes_placeholder, steps - 1).otherwise(steps)
        )
    )


def compute_future_coverage(catalog: Catalog, now: datetime) -> DataFrame:
    """Return each runnable policy's future partition coverage and its shortfall against the target."""
    unit = F.col("unit")
    target_period = F.col("target_period")
    shortfall = target_period - unit_ordinal(F.col("last_boundary"), unit)
    return with_latest_boundaries(
        get_runnable_policies(catalog, now), catalog, now
    ).select(
        "policy_id",
        F.expr("coalesce(head_count, 0) AS head_count"),
        F.expr("coalesce(head_count, 0) = num_future_partitions AS is_match"),
        "last_boundary",
        ordinal_start(target_period, unit).alias("target_boundary"),
        F.when(shortfall < 0, 0).otherwise(shortfall).alias("units_short"),
        F.datediff("last_boundary", date_literal(now)).alias("days_left"),
    )


def _generate_due_boundaries(policies: DataFrame) -> DataFrame:
    return (
        policies.selectExpr("*", "explode(sequence(0, steps)) AS step")
        .withColumn(
            "boundary", add_units(F.col("anchor"), F.col("step"), F.col("unit"))
        )
        .filter("step > 0 AND boundary IS DISTINCT FROM newest")
    )


def plan_splits(catalog: Catalog, now: datetime) -> DataFrame:
    """Return each due boundary with the partition it would split and that partition's row count."""
    split_policies = get_runnable_policies(catalog, now).filter("is_split")
    partition_number_sql = (
        "int(coalesce(boundary_count, 0)) + IF(newest > boundary, 0, 1)"
    )
    due_boundaries = _generate_due_boundaries(
        with_latest_boundaries(split_policies, catalog, now)
    )
    return with_sizes(
        due_boundaries.withColumn("partition_number", F.expr(partition_number_sql)),
        catalog,
    ).select(
        "policy_id",
        "boundary",
        encode_key(F.col("boundary"), F.col("key_width")).alias("boundary_int"),
        F.col("partition_number").alias("cut_partition"),
        F.col("row_count").alias("rows_at_risk"),
    )


def plan_new_storage(catalog: Catalog, now: datetime) -> DataFrame:
    """Return the storage names and size for each due boundary, derived from the family's first table."""
    storage_policies = get_runnable_policies(catalog, now).filter(
        "is_split AND create_file_group"
    )
    lead_tables = get_last_partition_sizes(catalog).selectExpr(
        "table_id AS lead_table_id", "table_name", "size_mb"
    )
    due_boundaries = _generate_due_boundaries(
        with_latest_boundaries(storage_policies, catalog, now).join(
            lead_tables, "lead_table_id"
        )
    )
    name_columns = storage_names(F.col("table_name"), F.col("label"))
    labelled = due_boundaries.withColumn(
        "label", period_label(F.col("boundary"), F.col("unit"))
    )
    return labelled.select("policy_id", "boundary", *name_columns, "size_mb")


def find_boundary_gaps(catalog: Catalog, now: datetime) -> DataFrame:
    """Find adjacent boundaries that are not one unit apart in each policy's tail (expired) and head (future)."""
    boundaries = catalog.slots.select("function_id", "boundary").distinct()
    adjacent_pairs = with_window_measures(
        boundaries,
        ["function_id"],
        ["boundary"],
        F.trunc("boundary", "month"),
        following=next_row("boundary"),
    ).selectExpr("function_id", "boundary", "following.boundary AS next_boundary")
    boundary = F.col("boundary")
    next_boundary = F.col("next_boundary")
    zones = F.array(
        F.when(next_boundary < F.col("cutoff"), "tail"),
        F.when(boundary > time_literal(start_of_day(now)), "head"),
    )
    return (
        skew_safe_join(
            adjacent_pairs, get_runnable_policies(catalog, now), ["function_id"]
        )
        .withColumn(
            "units_apart", units_between(boundary, next_boundary, F.col("unit"))
        )
        .filter("units_apart != 1")
        .select(
            "policy_id",
            F.explode(zones).alias("zone_name"),
            boundary,
            next_boundary,
            "units_apart",
        )
        .filter("zone_name IS NOT NULL")
    )


def find_nonempty_last_partitions(catalog: Catalog, now: datetime) -> DataFrame:
    """Find runnable policies whose last, open-ended partition contains rows.

    That partition never expires, and every split of it requires data movement.
    """
    last_slots = catalog.slots.groupBy("function_id").agg(
        F.expr("max(partition_number) AS partition_number"),
        F.expr("max(boundary) AS open_since"),
    )
    managed_slots = get_runnable_policies(catalog, now).join(last_slots, "function_id")
    return (
        with_sizes(managed_slots, catalog)
        .filter("row_count > 0")
        .selectExpr(
            "policy_id",
            "partition_number",
            "open_since",
            "row_count",
            f"pages div {PAGES_PER_MB} AS size_mb",
            "is_split",
        )
    )
