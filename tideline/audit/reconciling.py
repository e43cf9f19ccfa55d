"""Reconcile the audit log against the policies and the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.audit.terms import BOUNDARY_STEPS, LOG_ORDER, is_step
from tideline.operators.groups import skew_safe_join
from tideline.plans.steps import PURGE_STEPS, StepName
from tideline.sources.catalog import (
    FUNCTION_KEY_COLUMNS,
    Catalog,
    lowercase_name_columns,
)

TABLE_NAME_COLUMNS = [*FUNCTION_KEY_COLUMNS, "schema_name", "table_name"]


def find_purges_without_archive(
    log: DataFrame,
    policies_df: DataFrame,
    export_steps: Sequence[str] = (StepName.ARCHIVE,),
) -> DataFrame:
    """Return non-empty purges under an archiving policy with no prior export of the same partition.

    A purge logged without its table or boundary cannot match an export, so it counts as unarchived.
    """
    partition_key = [*TABLE_NAME_COLUMNS, "boundary_time"]
    normalized_df = log.withColumns(
        {"place": F.struct(*LOG_ORDER), "logged_name": F.col("table_name")}
        | lowercase_name_columns(*TABLE_NAME_COLUMNS)
    )
    exports_df = (
        normalized_df.filter(is_step(*export_steps))
        .dropna(subset=partition_key)
        .groupBy(*partition_key)
        .agg(F.expr("min(place) AS first_export"))
    )
    archive_policies_df = policies_df.filter("is_archive").withColumns(
        lowercase_name_columns()
    )
    purges_df = normalized_df.filter(
        is_step(*PURGE_STEPS) & F.expr("row_total IS NULL OR row_total > 0")
    ).join(
        archive_policies_df.select(*FUNCTION_KEY_COLUMNS, "policy_id"),
        FUNCTION_KEY_COLUMNS,
    )
    return (
        skew_safe_join(purges_df, exports_df, partition_key, "left")
        .filter("first_export IS NULL OR first_export > place")
        .selectExpr(
            "log_id",
            "policy_id",
            "insert_time",
            "logged_name AS table_name",
            "boundary_time",
            "row_total",
        )
    )


def find_unapplied_boundary_changes(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Return boundaries whose latest logged merge or split is not reflected in the catalog."""
    is_merge = F.col("step_name") == StepName.MERGE
    latest_attempts_df = (
        log.filter(is_step(*BOUNDARY_STEPS) & F.col("boundary_time").isNotNull())
        .withColumns(lowercase_name_columns())
        .groupBy(*FUNCTION_KEY_COLUMNS, F.col("boundary_time").alias("boundary"))
        .agg(
            F.max(F.struct(*LOG_ORDER, "step_name")).alias("last"),
            F.count_if(is_merge).alias("merges"),
            F.count_if(~is_merge).alias("splits"),
        )
        .select("*", "last.*")
    )
    boundaries_df = catalog.slots.selectExpr(
        "function_id", "boundary", "true AS is_there"
    ).distinct()
    return (
        latest_attempts_df.join(
            catalog.functions.withColumns(lowercase_name_columns()),
            FUNCTION_KEY_COLUMNS,
        )
        .join(boundaries_df, ["function_id", "boundary"], "left")
        .filter(is_merge == F.col("is_there").isNotNull())
        .select(
            "function_id",
            "boundary",
            "step_name",
            "log_id",
            F.col("insert_time").alias("last_tried"),
            F.when(is_merge, F.col("merges"))
            .otherwise(F.col("splits"))
            .alias("attempt_count"),
        )
    )
