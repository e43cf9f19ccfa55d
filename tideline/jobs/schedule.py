"""The scheduled job, which runs every active policy in id order and continues after failures."""

import contextlib
import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tideline.errors import InvalidSetup, PoliciesFailed
from tideline.jobs.maintenance import maintain
from tideline.jobs.run import Run, StopCallback
from tideline.operators.census import IncrementalTotals
from tideline.plans.policy import POLICY_COLUMNS, Policy
from tideline.plans.steps import Step, StepName
from tideline.session import create_small_df
from tideline.sources.audit_log import AuditLogger
from tideline.sources.tables import SCHEMAS
from tideline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class PolicyOutcome(NamedTuple):
    policy_id: int
    function_name: str
    status: str
    rows_purged: int | None = None
    rows_archived: int | None = None
    rows_live: int | None = None
    boundary_count: int | None = None
    error_text: str | None = None
    expired_mb: int | None = None
    freed_mb: int | None = None
    released_folders: int | None = None
    released_mb: int | None = None


OUTCOME_SCHEMA = """
    policy_id bigint, function_name string, status string, rows_purged bigint,
    rows_archived bigint, rows_live bigint, boundary_count bigint, error_text string,
    expired_mb bigint, freed_mb bigint, released_folders bigint, released_mb bigint"""


class ScheduledRunResult(NamedTuple):
    """One outcome row per policy, plus a single error listing all failed functions, if any."""

    outcomes: DataFrame
    error: PoliciesFailed | None


def build_policy_table(spark: SparkSession, policies: Sequence[Policy]) -> DataFrame:
    """Build a DataFrame for ``maintain_all`` from policies defined in code. All are active and run in the given order."""
    full_schema = StructType.fromDDL(SCHEMAS["retention_policies"])
    schema = StructType(
        [full_schema[name] for name in ["policy_id", "is_active", *POLICY_COLUMNS]]
    )
    return create_small_df(
        spark,
        [
            (policy_id, True, *policy.as_row())
            for policy_id, policy in enumerate(policies, 1)
        ],
        schema,
    )


def maintain_stored(
    warehouse: Warehouse,
    policy: Policy,
    now: datetime,
    dry_run: bool = True,
    should_stop: StopCallback | None = None,
) -> Run:
    """Run maintenance on the policy's family, using only the state stored in the warehouse."""
    function_key = policy.db_name, policy.function_name
    with _log_start_failure(warehouse, *function_key, dry_run):
        archive = (
            warehouse.archive(*function_key, policy.archive_path)
            if policy.archive
            else None
        )
    return maintain(
        warehouse.family(*function_key),
        policy,
        now,
        log=warehouse.log,
        archive=archive,
        dry_run=dry_run,
        should_stop=should_stop,
    )


@contextlib.contextmanager
def _log_start_failure(
    warehouse: Warehouse, db_name: str, function_name: str, dry_run: bool
) -> Iterator[None]:
    """Log a failed start step if the block raises ``InvalidSetup``, except in a dry run. Always re-raises."""
    try:
        yield
    except InvalidSetup as error:
        if not dry_run:
            AuditLogger(warehouse.log, db_name, function_name).record(
                Step(StepName.START), error=error
            )
        raise


def maintain_all(
    policies_df: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    dry_run: bool = True,
    supplement: bool = False,
    count_live: bool = False,
) -> ScheduledRunResult:
    """Run maintenance on each policy's stored family, reporting it as skipped, failed, done or planned.

    Policies are fetched to the driver incrementally; each family's rows are processed by Spark jobs.
    ``supplement`` applies to every policy, since the policy table has no column for it.
    ``rows_live`` is populated only with ``count_live``, as counting opens every file of every family.
    ``released_folders`` and ``released_mb`` report the data awaiting deletion by a family's owner.
    """
    outcomes = []
    for row in policies_df.orderBy("policy_id").toLocalIterator():
        outcome = PolicyOutcome(row.policy_id, row.function_name, "skipped")
        if row.is_active:
            try:
                outcome = _run_policy(
                    row, warehouse, now, dry_run, supplement, count_live
                )
            except Exception as error:
                logger.warning(
                    "%s.%s failed: %s", row.db_name, row.function_name, error
                )
                outcome = outcome._replace(status="failed", error_text=str(error))
        outcomes.append(outcome)
    failed_functions = [
        outcome.function_name for outcome in outcomes if outcome.status == "failed"
    ]
    return ScheduledRunResult(
        create_small_df(warehouse.spark, outcomes, OUTCOME_SCHEMA),
        PoliciesFailed(failed_functions) if failed_functions else None,
    )


def _run_policy(
    row: Row,
    warehouse: Warehouse,
    now: datetime,
    dry_run: bool,
    supplement: bool,
    count_live: bool,
) -> PolicyOutcome:
    with _log_start_failure(warehouse, row.db_name, row.function_name, dry_run):
        policy = replace(Policy.of_row(row), supplement=supplement)
    run = maintain_stored(warehouse, policy, now, dry_run)
    rows_live = None
    if count_live:
        (rows_stored,) = IncrementalTotals(
            warehouse.family(row.db_name, row.function_name)
        ).read()
        rows_live = rows_stored - run.rows_purged if dry_run else rows_stored
    return PolicyOutcome(
        row.policy_id,
        row.function_name,
        "planned" if dry_run else "done",
        run.rows_purged,
        run.rows_archived,
        rows_live,
        len(run.slide.outcome.values),
        expired_mb=run.expired_mb,
        freed_mb=None if dry_run else run.freed_mb,
        released_folders=None if dry_run else len(run.released),
        released_mb=None if dry_run else run.released_mb,
    )
