"""The purge phase of a maintenance run, either in place or via staging tables.

In both modes, a partition with an archiving policy is purged only after all its rows are archived.
"""

from collections.abc import Callable, Collection, Sequence

from tideline.errors import ArchiveConflict, ExportFailed
from tideline.functions.names import staging_name, supplement_name
from tideline.jobs.run import RunContext
from tideline.operators.archiving import (
    seal_archives,
    archive_and_check_partitions,
    write_supplements,
)
from tideline.operators.switching import STAGED_MARKER, stage_folders
from tideline.plans.steps import ARCHIVE_STEPS, PURGE_STEPS, Step, StepName
from tideline.session import run_in_parallel
from tideline.sources.change import Change, changing, retried
from tideline.sources.family import Family, Snapshot


def purge_in_place(work: RunContext) -> None:
    """Archive every table's expired partitions if the policy requires it, then truncate them."""
    exports = _ExportTracker(work)
    exports.write(work.snapshot)
    for table in work.snapshot.layout.members:
        work.safe_point(StepName.TRUNCATE_PARTITION, table)
        steps = [step for step in exports.safe_purges() if step.table == table]
        with work.journal.taking(*steps), changing(work.snapshot.family) as change:
            change.drop(table, work.folders_of(steps))
            exports.seal(change, steps)
    exports.fail_on_conflicts()


def purge_via_staging(work: RunContext) -> None:
    """Switch the expired partitions out to staging tables, then archive and drop them from there.

    Partitions that could not be archived are switched back, even if the export fails or is stopped.
    """
    family = work.snapshot.family
    layout = work.snapshot.layout
    slide = work.run.slide
    with work.taking(StepName.SWITCH), changing(family) as change:
        for table in layout.members:
            stage_folders(
                change,
                table,
                layout.folders(table, slide.expired),
                slide.policy.create_staging,
            )
        change.mark(
            STAGED_MARKER,
            {"tables": layout.members, "created": slide.policy.create_staging},
        )

    exports = _ExportTracker(work)
    try:
        exports.write(change.result, from_staging=True)
    finally:
        steps = exports.safe_purges()
        with work.journal.taking(*steps):
            settle_staging(
                family,
                work.folders_of(steps),
                lambda final_change: exports.seal(final_change, steps),
            )
    exports.fail_on_conflicts()


@retried
def settle_staging(
    family: Family,
    discard: Collection[str] = (),
    along_with: Callable[[Change], None] | None = None,
) -> None:
    """Finalize a staged purge: drop the folders in ``discard`` and switch all others back.

    Every run calls this first, in case an earlier run was killed with rows still in staging.
    """
    with changing(family) as change:
        layout = change.base.layout
        if (marker := layout.marks.get(STAGED_MARKER)) is None:
            return
        for table in marker["tables"]:
            staging_table = staging_name(table)
            change.drop(staging_table, layout.folders(staging_table))
            change.attach(
                table,
                (
                    folder
                    for folder in layout.folders(staging_table)
                    if folder not in discard
                ),
            )
            if marker["created"]:
                change.drop_table(staging_table)
        change.mark(STAGED_MARKER, None)
        if along_with is not None:
            along_with(change)


class _ExportTracker:
    """Runs the archive exports and tracks which partitions are safe to purge, even if an export fails."""

    def __init__(self, work: RunContext):
        self._work = work
        self._unsecured = {
            step.place: step for step in work.run.steps_named(*ARCHIVE_STEPS)
        }

    def write(self, snapshot: Snapshot, from_staging: bool = False) -> None:
        def export_table(table: str) -> None:
            self._export(
                snapshot, table, staging_name(table) if from_staging else table
            )

        if self._unsecured:
            with self._work.taking(*ARCHIVE_STEPS, physical_name=self._location):
                run_in_parallel(
                    snapshot.family.spark,
                    export_table,
                    self._work.snapshot.layout.members,
                )

    def safe_purges(self) -> list[Step]:
        return [
            step
            for step in self._work.run.steps_named(*PURGE_STEPS)
            if step.place not in self._unsecured
        ]

    def seal(self, change: Change, purge_steps: Sequence[Step]) -> None:
        """Seal the archives of the partitions that ``change`` truncates."""
        work = self._work
        for table in {
            step.table
            for step in purge_steps
            if step.rows and work.run.slide.policy.archive
        }:
            partitions = [step.partition for step in purge_steps if step.table == table]
            seal_archives(change, work.snapshot.layout, table, partitions, work.archive)

    def fail_on_conflicts(self) -> None:
        """Raise if a partition is still pending after the exports, meaning its existing archive is missing rows."""
        if self._unsecured:
            error = ArchiveConflict(sorted(self._unsecured))
            self._work.journal.record(*self._unsecured.values(), error=error)
            raise error

    def _location(self, step: Step) -> str:
        return self._work.archive.folder.uri_of(self._work.run.archive_of(step))

    def _export(self, snapshot: Snapshot, table: str, source_table: str) -> None:
        work, slide = self._work, self._work.run.slide
        steps = [
            step for step in work.run.steps_named(*ARCHIVE_STEPS) if step.table == table
        ]
        work.safe_point(StepName.ARCHIVE, table)
        try:
            rows_written, late_counts = archive_and_check_partitions(
                snapshot, table, slide.expired, work.archive, source_table
            )
        except ExportFailed as error:
            for step in steps:
                is_empty_before_failure = (
                    step.name is StepName.ARCHIVE_EMPTY
                    and step.partition < error.partition
                )
                if is_empty_before_failure or step.partition in error.archived:
                    del self._unsecured[step.place]
            raise
        work.exported.append(rows_written)
        for step in steps:
            if step.partition not in late_counts:
                del self._unsecured[step.place]
        if late_counts and slide.policy.supplement:
            late_steps = (step for step in steps if step.partition in late_counts)
            supplement_steps = [
                step._replace(name=StepName.ARCHIVE, rows=late_counts[step.partition])
                for step in late_steps
            ]
            existing_uris = set(map(work.archive.folder.uri_of, work.archive.names()))
            work.journal.record(
                *supplement_steps,
                physical_name=lambda step: supplement_name(
                    self._location(step), existing_uris
                ),
            )
            source_df = snapshot.placed(source_table or table, list(late_counts))
            work.exported.append(
                write_supplements(
                    snapshot.layout, table, source_df, list(late_counts), work.archive
                )
            )
            for step in supplement_steps:
                work.supplements.append(step)
                del self._unsecured[step.place]
