"""Sliding-window maintenance for one table family: purge, merge, reclaim and split."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from operator import call

from pyspark.sql import functions as F

from tideline.errors import InvalidSetup
from tideline.functions.boundaries import Boundaries
from tideline.jobs.purging import purge_in_place, purge_via_staging, settle_staging
from tideline.jobs.run import Run, StopCallback, RunContext
from tideline.operators.census import count_rows, count_stored_rows
from tideline.operators.reshaping import merge_boundaries, split_boundaries
from tideline.operators.switching import STAGED_MARKER
from tideline.plans.policy import Policy
from tideline.plans.slide import Slide
from tideline.plans.steps import Step, StepName
from tideline.session import run_in_parallel
from tideline.sources.archive import Archive
from tideline.sources.audit_log import AuditLog, AuditLogger
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import Layout
from tideline.sources.tables import KeyedTable


def maintain(
    family: Family,
    policy: Policy,
    now: datetime,
    *,
    log: AuditLog | None = None,
    archive: Archive | None = None,
    dry_run: bool = True,
    should_stop: StopCallback | None = None,
) -> Run:
    """Apply ``policy`` to a table family as of ``now``. Defaults to a dry run that only plans the steps.

    A real run logs each step before executing it and logs any failure before raising it. Runs are
    idempotent and can be stopped or killed at any point: rerunning completes the remaining work, and
    repeating a completed run is a no-op. Other jobs may append to the family concurrently.

    Freed space is measured after the purge and logged with ``RECLAIM``, or with ``End`` if the run
    merges no boundaries.
    """
    if dry_run:
        return _plan_run(family.snapshot(), policy, now, archive)
    if log is None:
        raise InvalidSetup("a real run needs an audit log")

    logger = AuditLogger(log, policy.db_name, policy.function_name)
    with logger.taking(Step(StepName.START)):
        settle_staging(family)
        snapshot = family.snapshot()
        if policy.archive and archive is not None:
            archive.check_usable(apart_from=family.path)
        run = _plan_run(snapshot, policy, now, archive)
    ctx = RunContext(run, snapshot, logger, archive, should_stop)
    slide = run.slide
    purge = purge_via_staging if policy.via_staging else purge_in_place
    purge(ctx)
    run = _with_storage_metrics(
        replace(run, supplements=ctx.supplements, rows_exported=sum(ctx.exported)),
        family,
    )

    if slide.merges:
        with ctx.taking(StepName.MERGE):
            merge_boundaries(family, slide.merges)
        with logger.taking(Step(StepName.RECLAIM), **run.space_details()):
            family.reclaim()
    with ctx.taking(StepName.SPLIT):
        rows_moved = split_boundaries(
            family,
            slide.splits,
            before_table=lambda table: ctx.safe_point(StepName.SPLIT, table),
        )
    logger.record(Step(StepName.END), **({} if slide.merges else run.space_details()))
    return replace(
        run,
        rows_moved=rows_moved,
        released=family.released() if rows_moved else run.released,
    )


def _with_storage_metrics(run: Run, family: Family) -> Run:
    """Return ``run`` with the bytes freed and the folders pending deletion, as measured from storage."""
    tracked = {*run.expired, *family.layout().released}
    leftover = {
        path: size
        for path, size in (family.unused_bytes() if tracked else {}).items()
        if path in tracked
    }
    freed = sum(size - leftover.get(path, 0) for path, size in run.expired.items())
    return replace(
        run,
        freed_bytes=freed,
        released={family.data.uri_of(path): size for path, size in leftover.items()},
    )


def is_maintenance_due(layout: Layout, policy: Policy, now: datetime) -> bool:
    """Return whether a run would change anything, without triggering a Spark job."""
    slide = Slide(layout.boundaries, policy, now)
    has_expired_rows = any(
        layout.folders(table, slide.expired) for table in layout.members
    )
    return bool(
        has_expired_rows
        or slide.merges
        or slide.splits
        or STAGED_MARKER in layout.marks
    )


def plan_dry_run(
    tables: Sequence[KeyedTable], boundaries: Boundaries, policy: Policy, now: datetime
) -> Run:
    """Plan a run for tables that are not stored yet. Reads their key columns and writes nothing."""
    slide = Slide(boundaries, policy, now)
    return Run.plan(slide, count_rows(tables, boundaries, slide.expired))


def _plan_run(
    snapshot: Snapshot, policy: Policy, now: datetime, archive: Archive | None
) -> Run:
    if not snapshot.layout.members:
        raise InvalidSetup(f"function {policy.function_name} has no tables")
    if policy.archive and archive is None:
        raise InvalidSetup(
            f"the policy of {policy.function_name} needs a place for its archives"
        )
    slide = Slide(snapshot.boundaries, policy, now)
    layout = snapshot.layout
    expired = [
        folder
        for table in layout.members
        for folder in layout.folders(table, slide.expired)
    ]
    jobs = [
        lambda: count_stored_rows(snapshot, layout.members, slide.expired),
        lambda: (
            snapshot.per_folder(snapshot.files(expired), expired, F.sum("length"))
            if expired
            else {}
        ),
    ]
    row_counts, sizes = run_in_parallel(snapshot.family.spark, call, jobs)
    return replace(
        Run.plan(slide, row_counts, archive),
        expired={folder: size for folder, (size,) in sizes.items()},
    )
