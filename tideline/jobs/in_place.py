"""In-place sliding-window maintenance for plain tables, adopted by path or registered in the SQL catalog.

Retained files are never moved, copied or rewritten, and existing readers and writers need no changes. Every
stored partition value is a boundary, so a split moves no rows and a purge removes whole folders.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from tideline.errors import ArchiveConflict, InvalidSetup
from tideline.functions.boundaries import PARTITION, Boundaries, Boundary
from tideline.functions.names import supplement_name
from tideline.functions.periods import Unit
from tideline.jobs.run import Run
from tideline.operators.archiving import (
    count_unarchived_rows,
    write_archives,
    write_supplements,
)
from tideline.plans.policy import Policy
from tideline.plans.slide import Slide
from tideline.plans.steps import ARCHIVE_STEPS, Step, StepName
from tideline.session import run_in_parallel
from tideline.sources.archive import Archive
from tideline.sources.audit_log import AuditLog, AuditLogger
from tideline.sources.folders import Folder
from tideline.sources.layout import Layout, Table
from tideline.sources.plain_tables import PlainTable, list_registered_members


@dataclass
class _Tail:
    """A table's expired partitions, with their values, row counts and sizes keyed by partition number."""

    table: PlainTable
    values: dict[int, Boundary | None]
    placed: DataFrame | None = None
    rows: dict[int, int] = field(default_factory=dict)
    bytes: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, table: PlainTable, slide: Slide) -> "_Tail":
        """Collect stats in one footer-only job. The file listing is reused, so exports read only the counted files."""
        stored_values = {
            slide.boundaries.number_of(value): value for value in table.partitions()
        }
        tail = cls(
            table,
            {
                number: stored_values[number]
                for number in slide.expired
                if number in stored_values
            },
        )
        if tail.values:
            tail.placed = slide.boundaries.place(
                table.rows(set(tail.values.values())), table.key.name
            )
            file_stats_df = tail.placed.groupBy(
                PARTITION, "_metadata.file_path", "_metadata.file_size"
            ).count()
            for number, row_count, size in (
                file_stats_df.groupBy(PARTITION).sum("count", "file_size").collect()
            ):
                tail.rows[number], tail.bytes[number] = row_count, size
        return tail

    def source(
        self, boundaries: Boundaries, partitions: Collection[int]
    ) -> tuple[Layout, str, DataFrame]:
        """Return the layout, table name and partition-numbered DataFrame needed to archive ``partitions``."""
        table = Table(
            self.table.name,
            self.placed.drop(PARTITION).schema.toNullable(),
            self.table.key.name,
        )
        df = self.placed.filter(boundaries.holds(table.key, partitions))
        return Layout(0, boundaries, {table.name: table}), table.name, df

    def steps(self, run: Run, kind: StepName) -> dict[int, Step]:
        """Return this table's steps of the given kind by partition number, skipping empty partitions."""
        return {
            step.partition: step
            for step in run.steps_named(kind)
            if step.table == self.table.name and step.rows
        }

    def location(self, number: int) -> str:
        return Folder.uri_of(*self.table.location(self.values[number]))

    def stored_bytes(self) -> dict[str, int]:
        """Return the size in bytes of each expired partition folder that still exists, keyed by URI."""
        paths = {
            number: self.table.location(value) for number, value in self.values.items()
        }
        return {
            root.uri_of(name): self.bytes.get(n, 0)
            for n, (root, name) in paths.items()
            if root.exists(name)
        }


def maintain_in_place(
    tables: Sequence[PlainTable],
    policy: Policy,
    now: datetime,
    *,
    log: AuditLog | None = None,
    archive: Archive | None = None,
    dry_run: bool = True,
) -> Run:
    """Run the equivalent of ``maintain`` on plain tables, using the union of their partition values as boundaries.

    An expired partition that cannot be hidden from readers without deleting another job's files gets a
    ``RELEASE PARTITION`` step instead of a purge. It stays readable and keeps its boundaries until its owner removes
    it. ``released`` lists these folders, along with those of partitions that were only dropped from the catalog.
    Runs are idempotent: the next run completes an interrupted one, and repeating a completed run is a no-op.

    Rows missing from an existing archive fail the run unless the policy enables ``supplement``. Plain tables have no
    purge history, so a late-arriving row that matches an archived row in every column is treated as archived.
    """
    if dry_run:
        return _plan_run(tables, policy, now, archive)[0]
    if log is None:
        raise InvalidSetup("a real run needs an audit log")

    logger = AuditLogger(log, policy.db_name, policy.function_name)
    with logger.taking(Step(StepName.START)):
        run, tails = _plan_run(tables, policy, now, archive)
        if policy.archive:
            archive.check_usable()
    archive_steps = run.steps_named(*ARCHIVE_STEPS)
    with logger.taking(
        *archive_steps,
        physical_name=lambda step: archive.folder.uri_of(run.archive_of(step)),
    ):
        to_archive = [tail for tail in tails.values() if archive_steps and tail.rows]
        late_steps = [
            step
            for tail in to_archive
            for step in _archive_late_rows(tail, run, archive, logger)
        ]
        rows_exported = sum(step.rows for step in late_steps) + sum(
            _export(tail, run, archive) for tail in to_archive
        )
    for name, tail in tails.items():
        steps = [
            step
            for step in run.steps_named(StepName.TRUNCATE_PARTITION, StepName.RELEASE)
            if step.table == name
        ]
        locations = {number: tail.location(number) for number in tail.values}
        with logger.taking(
            *steps, physical_name=lambda step, uris=locations: uris.get(step.partition)
        ):
            if purgeable := list(filter(tail.table.can_purge, tail.values.values())):
                tail.table.purge(purgeable)
    leftover = {
        location: size
        for tail in tails.values()
        for location, size in tail.stored_bytes().items()
    }
    run = replace(
        run,
        rows_exported=rows_exported,
        released=leftover,
        freed_bytes=run.expired_bytes - sum(leftover.values()),
    )

    logger.record(*run.steps_named(StepName.MERGE))
    logger.record(*run.steps_named(StepName.RECLAIM), **run.space_details())
    with logger.taking(*run.steps_named(StepName.SPLIT)):
        for table in tables:
            table.record(run.slide.outcome, run.slide.splits)
    logger.record(
        Step(StepName.END), **({} if run.slide.merges else run.space_details())
    )
    return run


def maintain_registered(
    spark: SparkSession, namespace: str, policy: Policy, now: datetime, **options
) -> Run:
    """Run ``maintain_in_place`` on the tables in ``namespace`` tagged with the policy's partition function."""
    return maintain_in_place(
        list_registered_members(spark, namespace, policy.function_name),
        policy,
        now,
        **options,
    )


def _plan_run(
    tables: Sequence[PlainTable], policy: Policy, now: datetime, archive: Archive | None
) -> tuple[Run, dict[str, _Tail]]:
    slide = Slide(_union_family_boundaries(tables, policy), policy, now)
    if policy.archive and archive is None:
        raise InvalidSetup(
            f"the policy of {policy.function_name} needs a place for its archives"
        )
    tails = {
        t.table.name: t
        for t in run_in_parallel(
            tables[0].spark, lambda table: _Tail.of(table, slide), tables
        )
    }
    unpurgeable = {
        (name, number)
        for name, tail in tails.items()
        for number, value in tail.values.items()
        if not tail.table.can_purge(value)
    }
    slide = replace(slide, occupied=frozenset(number for _, number in unpurgeable))
    run = Run.plan(slide, {name: tail.rows for name, tail in tails.items()}, archive)
    releases = {
        step: step._replace(name=StepName.RELEASE)
        for step in run.steps_named(StepName.TRUNCATE_PARTITION)
    }
    steps = [
        releases.get(step, step) if step.place in unpurgeable else step
        for step in run.steps
    ]
    expired_sizes = {
        location: size
        for tail in tails.values()
        for location, size in tail.stored_bytes().items()
    }
    return replace(run, steps=steps, expired=expired_sizes), tails


def _union_family_boundaries(
    tables: Sequence[PlainTable], policy: Policy
) -> Boundaries:
    if not tables:
        raise InvalidSetup(f"function {policy.function_name} has no tables")
    if (
        len({table.name for table in tables}) < len(tables)
        or len({table.is_integer for table in tables}) > 1
    ):
        raise InvalidSetup(
            f"the tables of {policy.function_name} need different names and the same kind of key"
        )
    if policy.unit is Unit.HOUR and any(
        isinstance(table.key.dataType, DateType) for table in tables
    ):
        raise InvalidSetup(
            "a table that is partitioned by date cannot get hourly boundaries"
        )
    return Boundaries(
        (value for table in tables for value in table.boundaries().values),
        tables[0].is_integer,
    )


def _export(tail: _Tail, run: Run, archive: Archive) -> int:
    """Archive the partitions that have no archive yet and return the number of rows written."""
    archive_names = {
        number: run.archive_of(step)
        for number, step in tail.steps(run, StepName.ARCHIVE).items()
    }
    return write_archives(
        *tail.source(run.slide.boundaries, archive_names), archive_names, archive
    )


def _archive_late_rows(
    tail: _Tail, run: Run, archive: Archive, logger: AuditLogger
) -> list[Step]:
    """Write rows missing from existing archives to supplements and return the logged steps."""
    boundaries = run.slide.boundaries
    archived = tail.steps(run, StepName.ARCHIVE_EXISTS)
    late_counts = (
        count_unarchived_rows(
            *tail.source(boundaries, archived), list(archived), archive
        )
        if archived
        else {}
    )
    if not late_counts:
        return []
    if not run.slide.policy.supplement:
        raise ArchiveConflict([(tail.table.name, number) for number in late_counts])
    steps = [
        archived[number]._replace(name=StepName.ARCHIVE, rows=count)
        for number, count in late_counts.items()
    ]
    existing = set(archive.names())
    logger.record(
        *steps,
        physical_name=lambda s: archive.folder.uri_of(
            supplement_name(run.archive_of(s), existing)
        ),
    )
    write_supplements(*tail.source(boundaries, late_counts), list(late_counts), archive)
    return steps
