"""Dry-run the scheduled job for every database, using only the catalog."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.errors import PoliciesFailed
from tideline.fleet.head import latest_boundary_aggregates, plan_splits, with_due_count
from tideline.fleet.policies import resolve_policies, get_runnable_policies
from tideline.fleet.tail import SLOT_KEY, expired_partitions
from tideline.functions.periods import time_literal
from tideline.operators.groups import (
    skew_safe_join,
    with_window_measures,
    sum_before,
    union_all,
)
from tideline.plans.policy import start_of_day
from tideline.plans.steps import StepName
from tideline.sources.catalog import Catalog
from tideline.sources.scratch import materialize


class Preview(NamedTuple):
    """Dry-run result: one outcome row per policy, and the error the scheduled job would fail with, if any."""

    outcomes: DataFrame
    error: PoliciesFailed | None


def _aggregate_window_ends(
    catalog: Catalog, cutoffs: DataFrame, now: datetime
) -> DataFrame:
    """Compute each function's expired totals and ``latest_boundary_aggregates`` in one pass over the slots.

    Each expired (tail) boundary has its own window partition, so the top-two filter only drops future boundaries.
    """
    table_row_counts = catalog.base_sizes.groupBy("table_id", "partition_number").agg(
        F.expr("sum(row_total) AS row_count")
    )
    slot_totals = (
        table_row_counts.join(
            catalog.members.select("table_id", "function_id"), "table_id"
        )
        .groupBy(*SLOT_KEY)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count_if(row_count > 0) AS archives"),
        )
    )
    boundary = F.col("boundary")
    is_tail = F.col("is_tail")
    tail_flags = F.array(
        F.when(boundary < F.col("cutoff"), True),
        F.when(boundary > time_literal(start_of_day(now)), False),
    )
    rank = F.row_number().over(
        Window.partitionBy("function_id", F.when(is_tail, boundary)).orderBy(
            boundary.desc()
        )
    )
    return (
        skew_safe_join(catalog.slots, cutoffs, ["function_id"])
        .select(*SLOT_KEY, boundary, F.explode(tail_flags).alias("is_tail"))
        .filter(is_tail.isNotNull())
        .join(slot_totals, SLOT_KEY, "left")
        .groupBy("function_id", "is_tail", "boundary")
        .agg(
            F.expr("count(*) AS slots"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(archives) AS archives"),
        )
        .withColumn("place", rank)
        .filter("place <= 2")
        .withColumn("place", F.when(~is_tail, F.col("place")))
        .groupBy("function_id")
        .agg(
            F.count_if(is_tail).alias("boundaries"),
            *(
                F.sum(F.when(is_tail, F.col(name))).alias(name)
                for name in ("slots", "row_count", "archives")
            ),
            *latest_boundary_aggregates(now),
        )
    )


def preview_all(catalog: Catalog, now: datetime) -> Preview:
    """Return each policy's status (skipped, failed or planned) and its archive, purge, merge and split counts."""
    policies = materialize(resolve_policies(catalog, now), "policies")
    cutoffs = policies.filter("is_active AND fault IS NULL").select(
        "function_id", "cutoff"
    )
    metric_exprs = {
        "cutoff": "cutoff",
        "expired_count": "coalesce(slots, 0)",
        "rows_to_purge": "coalesce(row_count, 0)",
        "archive_count": "IF(is_archive, coalesce(archives, 0), 0)",
        "merge_count": "IF(is_merge, greatest(boundaries - 1, 0), 0)",
        "split_count": "IF(is_split, due_count, 0)",
    }
    status_sql = "CASE WHEN NOT is_active THEN 'skipped' WHEN fault IS NULL THEN 'planned' ELSE 'failed' END"
    outcomes = (
        with_due_count(
            policies.join(
                _aggregate_window_ends(catalog, cutoffs, now), "function_id", "left"
            ),
            now,
        )
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "policy_id",
            "status",
            *(
                f"IF(status = 'planned', {sql}, NULL) AS {name}"
                for name, sql in metric_exprs.items()
            ),
        )
    )
    failed_policies = policies.filter("is_active AND fault IS NOT NULL").select(
        "policy_id", "db_name", "given_name"
    )
    failed_names = [
        f"{db_name}.{name}" for _, db_name, name in sorted(failed_policies.collect())
    ]
    return Preview(outcomes, PoliciesFailed(failed_names) if failed_names else None)


def preview_steps(catalog: Catalog, now: datetime) -> DataFrame:
    """Return the numbered steps of each runnable policy. A partition's steps cover all tables in its family."""
    policies = get_runnable_policies(catalog, now).select("policy_id", "is_archive")
    expired = materialize(
        skew_safe_join(expired_partitions(catalog, now), policies, ["policy_id"]),
        "expired",
    )
    partition_columns = ["policy_id", "partition_number", "boundary", "row_count"]
    to_merge = expired.filter("will_merge")
    step_specs = [
        (1, StepName.START, policies.select("policy_id")),
        (
            2,
            StepName.ARCHIVE,
            expired.filter("is_archive AND row_count > 0").select(partition_columns),
        ),
        (2, StepName.TRUNCATE_PARTITION, expired.select(partition_columns)),
        (3, StepName.MERGE, to_merge.select("policy_id", "boundary").distinct()),
        (4, StepName.RECLAIM, to_merge.select("policy_id").distinct()),
        (5, StepName.SPLIT, plan_splits(catalog, now).select("policy_id", "boundary")),
        (6, StepName.END, policies.select("policy_id")),
    ]
    steps = union_all(
        df.withColumns({"phase": F.lit(phase), "step_name": F.lit(name)})
        for phase, name, df in step_specs
    )
    numbered_steps = with_window_measures(
        materialize(steps, "steps"),
        ["policy_id"],
        ["phase", "boundary", "partition_number", "step_name"],
        F.struct("phase", F.trunc("boundary", "month")),
        earlier=sum_before(F.lit(1)),
    )
    return numbered_steps.selectExpr(
        "policy_id", "earlier + 1 AS step_no", "step_name", *partition_columns[1:]
    )
