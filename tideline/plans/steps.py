"""The steps of a maintenance run. A dry run lists the same steps that a real run logs and executes."""

from collections.abc import Collection, Mapping
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.boundaries import Boundaries
from tideline.functions.names import archive_name
from tideline.plans.slide import Slide
from tideline.session import create_small_df

# Row counts by table and partition. Empty partitions may be omitted.
RowCounts = Mapping[str, Mapping[int, int]]


class StepName(StrEnum):
    START = "Start"
    SWITCH = "SWITCH"
    ARCHIVE = "ARCHIVE"
    ARCHIVE_EXISTS = "ARCHIVE EXISTS"
    ARCHIVE_EMPTY = "ARCHIVE EMPTY"
    TRUNCATE = "TRUNCATE"
    TRUNCATE_PARTITION = "TRUNCATE PARTITION"
    RELEASE = "RELEASE PARTITION"
    MERGE = "MERGE"
    RECLAIM = "RECLAIM"
    SPLIT = "SPLIT"
    END = "End"


ARCHIVE_STEPS = (StepName.ARCHIVE, StepName.ARCHIVE_EXISTS, StepName.ARCHIVE_EMPTY)
PURGE_STEPS = (StepName.TRUNCATE, StepName.TRUNCATE_PARTITION)


class Step(NamedTuple):
    name: StepName | None
    table: str | None = None
    partition: int | None = None
    boundary: datetime | None = None
    rows: int | None = None

    @property
    def place(self) -> tuple[str | None, int | None]:
        return self.table, self.partition


def _build_partition_steps(
    step_name: StepName,
    boundaries: Boundaries,
    partitions: Collection[int],
    row_counts: RowCounts,
) -> list[Step]:
    """Build one step per partition and table, ordered by partition (oldest first), then by table name."""
    times = boundaries.times
    return [
        Step(
            step_name,
            table,
            number,
            times.get(number),
            row_counts[table].get(number, 0),
        )
        for number in sorted(partitions)
        for table in sorted(row_counts)
    ]


def _build_archive_step(
    step: Step, boundaries: Boundaries, existing_archives: Collection[str]
) -> Step:
    """Build the archive step for ``step``'s partition, skipping the export if it is already archived or empty."""
    if archive_name(step.table, boundaries.upper(step.partition)) in existing_archives:
        return step._replace(name=StepName.ARCHIVE_EXISTS)
    return step._replace(name=StepName.ARCHIVE if step.rows else StepName.ARCHIVE_EMPTY)


def list_steps(
    slide: Slide, row_counts: RowCounts, existing_archives: Collection[str] = ()
) -> list[Step]:
    """List the steps for ``slide``, given the expired row counts and the names of existing archives."""
    boundaries = slide.boundaries
    steps = [Step(StepName.START)]
    purge_step_name = (
        StepName.TRUNCATE if slide.policy.via_staging else StepName.TRUNCATE_PARTITION
    )
    for purge_step in _build_partition_steps(
        purge_step_name, boundaries, slide.expired, row_counts
    ):
        if slide.policy.via_staging:
            steps.append(purge_step._replace(name=StepName.SWITCH))
        if slide.policy.archive:
            steps.append(_build_archive_step(purge_step, boundaries, existing_archives))
        steps.append(purge_step)
    steps += [
        Step(StepName.MERGE, boundary=boundaries.time_of(boundary))
        for boundary in slide.merges
    ]
    if slide.merges:
        steps.append(Step(StepName.RECLAIM))
    steps += [
        Step(StepName.SPLIT, boundary=boundaries.time_of(boundary))
        for boundary in slide.splits
    ]
    return [*steps, Step(StepName.END)]


def steps_to_df(spark: SparkSession, steps: list[Step]) -> DataFrame:
    return create_small_df(
        spark,
        [(step_no, *step) for step_no, step in enumerate(steps, 1)],
        "step_no int, step_name string, table_name string, partition_number int, "
        "boundary timestamp_ntz, row_count bigint",
    )
