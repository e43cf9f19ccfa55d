"""Resolve policies to their partition functions and validate them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.periods import Unit, date_literal
from tideline.functions.time_keys import DECLARED_KEY_CLASSES
from tideline.sources.catalog import (
    FUNCTION_KEY_COLUMNS,
    Catalog,
    lowercase_name_columns,
)

# Faults that prevent an active policy from running, as SQL predicates over a policy joined to its family.
FAULT_CHECKS = {
    "unknown_function": "function_id IS NULL",
    "no_tables": "function_id IS NOT NULL AND lead_table_id IS NULL",
    "bad_key_type": f"lower(key_type) NOT IN {tuple(DECLARED_KEY_CLASSES)}",
    "bad_unit": f"upper(boundary_unit) NOT IN {tuple(Unit.__members__)}",
}
WARNING_CHECKS = {"no_archive_path": "is_archive AND coalesce(archive_path, '') = ''"}


def _get_function_families(catalog: Catalog) -> DataFrame:
    """Return every function with lowercased names and the ID of its first member table, if any."""
    lead_tables = catalog.members.groupBy("function_id").agg(
        F.expr("min(table_id) AS lead_table_id")
    )
    return catalog.functions.withColumns(lowercase_name_columns()).join(
        lead_tables, "function_id", "left"
    )


def _build_check_columns(checks: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"IF({predicate}, '{name}', NULL)") for name, predicate in checks.items()
    ]


def resolve_policies(catalog: Catalog, now: datetime) -> DataFrame:
    """Join each policy to its function and add its ``unit``, ``cutoff`` and first ``fault``, if any.

    Names are lowercased; ``given_name`` preserves the function name as written in the policy.
    """
    normalized = catalog.policies.withColumns(
        {"given_name": F.col("function_name"), **lowercase_name_columns()}
    )
    return normalized.join(
        _get_function_families(catalog), FUNCTION_KEY_COLUMNS, "left"
    ).withColumns(
        {
            "unit": F.upper("boundary_unit"),
            "cutoff": F.date_sub(date_literal(now), "days_to_keep_data").try_cast(
                "timestamp_ntz"
            ),
            "fault": F.coalesce(*_build_check_columns(FAULT_CHECKS)),
        }
    )


def get_runnable_policies(catalog: Catalog, now: datetime) -> DataFrame:
    """Return the active policies that have no fault. There is at most one per function."""
    return resolve_policies(catalog, now).filter("is_active AND fault IS NULL")


def validate_policies(catalog: Catalog) -> DataFrame:
    """Return validation findings for all policies, active or not, and for families that have no policy."""
    joined = catalog.policies.withColumns(lowercase_name_columns()).join(
        _get_function_families(catalog), FUNCTION_KEY_COLUMNS, "full"
    )
    findings = F.when(
        F.col("policy_id").isNotNull(),
        F.array(*_build_check_columns(FAULT_CHECKS | WARNING_CHECKS)),
    ).when(F.col("lead_table_id").isNotNull(), F.array(F.lit("no_policy")))
    exploded = joined.select(
        "policy_id", "function_id", F.explode(findings).alias("finding")
    )
    return exploded.filter("finding IS NOT NULL")
