"""The plan and execution context of a maintenance run."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from tideline.errors import RunStopped
from tideline.functions.names import archive_name
from tideline.plans.slide import Slide
from tideline.plans.steps import PURGE_STEPS, RowCounts, Step, StepName, list_steps
from tideline.sources.archive import Archive
from tideline.sources.audit_log import AuditLogger
from tideline.sources.family import Snapshot

logger = logging.getLogger(__name__)

# Called before a step is executed on a table; returning True stops the run at that point.
StopCallback = Callable[[StepName, str], bool]


@dataclass(frozen=True)
class Run:
    """The planned steps of a run and, once it has finished, its results.

    ``expired`` maps each folder of the expired partitions to its size in bytes, and ``freed_bytes`` is how much of
    that was gone from storage after the purge. ``released`` maps each unreferenced folder awaiting deletion by its
    owner, from this run or an earlier one, to its size in bytes. ``supplements`` are the exports of late-arriving
    rows, which a dry run cannot predict. ``rows_exported`` is the row count observed while a real run wrote its exports.
    """

    slide: Slide
    steps: list[Step]
    expired: Mapping[str, int] = field(default_factory=dict)
    freed_bytes: int = 0
    rows_moved: int = 0
    released: Mapping[str, int] = field(default_factory=dict)
    supplements: Sequence[Step] = ()
    rows_exported: int | None = None

    @classmethod
    def plan(
        cls, slide: Slide, counts: RowCounts, archive: Archive | None = None
    ) -> "Run":
        for message in slide.remarks():
            logger.info(
                "%s.%s: %s", slide.policy.db_name, slide.policy.function_name, message
            )
        existing_archives = (
            set(archive.names()) if archive and slide.policy.archive else ()
        )
        return cls(slide, list_steps(slide, counts, existing_archives))

    def steps_named(self, *names: StepName) -> list[Step]:
        return [step for step in self.steps if step.name in names]

    def archive_of(self, step: Step) -> str:
        """Return the archive name for the step's table and partition."""
        return archive_name(step.table, self.slide.boundaries.upper(step.partition))

    @property
    def rows_purged(self) -> int:
        return sum(step.rows for step in self.steps_named(*PURGE_STEPS))

    @property
    def rows_archived(self) -> int:
        planned_rows = sum(step.rows for step in self.steps_named(StepName.ARCHIVE))
        return planned_rows if self.rows_exported is None else self.rows_exported

    @property
    def expired_bytes(self) -> int:
        return sum(self.expired.values())

    @property
    def expired_mb(self) -> int:
        return self.expired_bytes // 2**20

    @property
    def freed_mb(self) -> int:
        return self.freed_bytes // 2**20

    @property
    def released_mb(self) -> int:
        return math.ceil(sum(self.released.values()) / 2**20)

    def space_details(self) -> dict[str, object]:
        """Return the storage fields for the audit log. Only physically deleted data counts as freed."""
        pending_summary = f"{len(self.released)} released folders of {self.released_mb} MB await deletion"
        return {
            "size_mb": self.freed_mb,
            "command_text": f"{self.freed_bytes} bytes freed; {pending_summary}",
        }


@dataclass(frozen=True)
class RunContext:
    """The state of a real run in progress. It purges only the folders it counted in ``snapshot``."""

    run: Run
    snapshot: Snapshot
    journal: AuditLogger
    archive: Archive | None
    should_stop: StopCallback | None
    supplements: list[Step] = field(default_factory=list)
    exported: list[int] = field(default_factory=list)

    def taking(
        self, *names: StepName, **details: object
    ) -> AbstractContextManager[None]:
        """Return a context manager that logs the named steps, which the ``with`` block then executes."""
        return self.journal.taking(*self.run.steps_named(*names), **details)

    def folders_of(self, steps: Sequence[Step]) -> set[str]:
        """Return the snapshot's folders for the partitions that ``steps`` target."""
        return {
            folder
            for table in {step.table for step in steps}
            for folder in self.snapshot.layout.folders(
                table, (s.partition for s in steps if s.table == table)
            )
        }

    def safe_point(self, step_name: StepName, table: str) -> None:
        if self.should_stop is not None and self.should_stop(step_name, table):
            raise RunStopped(f"stopped before {step_name} of {table}")
