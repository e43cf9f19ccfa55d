"""Export partitions to archives, verify and restore them, and read live and archived data together."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.errors import ExportFailed, PartitionNotEmpty, VerificationFailed
from tideline.functions.boundaries import PARTITION
from tideline.functions.names import archive_name, quoted, supplement_name, supplemented
from tideline.operators.census import partition_stats
from tideline.operators.verification import (
    Checksum,
    compare_rows,
    find_mismatched_partitions,
    find_missing_rows,
)
from tideline.plans.steps import StepName
from tideline.session import create_small_df
from tideline.sources.archive import ARCHIVE_NAME, Archive
from tideline.sources.change import Change, changing, retried
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import Layout
from tideline.sources.scratch import materialize
from tideline.sources.tables import KeyedTable


def archive_names(
    layout: Layout, table: str, partitions: Sequence[int]
) -> dict[int, str]:
    """Return each partition's archive name. The open-ended partition has no upper bound and is omitted."""
    upper_bounds = {
        partition: layout.boundaries.upper(partition)
        for partition in sorted(partitions)
    }
    return {
        p: archive_name(table, bound)
        for p, bound in upper_bounds.items()
        if bound is not None
    }


def archive_partitions(
    snapshot: Snapshot,
    table: str,
    partitions: Sequence[int],
    archive: Archive,
    source: str | None = None,
) -> dict[int, StepName]:
    """Export the given partitions and return the outcome for each. The table is not modified.

    Existing archives are not overwritten and empty partitions are skipped. ``source`` names the
    staging table if the rows have been switched out of ``table``.
    """
    return _export(snapshot, table, partitions, archive, source)[0]


def _export(
    snapshot: Snapshot,
    table: str,
    partitions: Sequence[int],
    archive: Archive,
    source: str | None,
) -> tuple[dict[int, StepName], int]:
    """Export the partitions and return the outcome for each, along with the number of rows written."""
    existing_names = set(archive.names())
    non_empty = snapshot.layout.partitions(source or table)
    names = archive_names(snapshot.layout, table, partitions)
    outcomes = {}
    for partition, name in names.items():
        outcome_if_missing = (
            StepName.ARCHIVE if partition in non_empty else StepName.ARCHIVE_EMPTY
        )
        outcomes[partition] = (
            StepName.ARCHIVE_EXISTS if name in existing_names else outcome_if_missing
        )
    if pending := {
        partition: name
        for partition, name in names.items()
        if outcomes[partition] is StepName.ARCHIVE
    }:
        return outcomes, write_archives(
            snapshot.layout,
            table,
            snapshot.placed(source or table, pending),
            pending,
            archive,
        )
    return outcomes, 0


def write_archives(
    layout: Layout,
    table: str,
    df: DataFrame,
    names: Mapping[int, str],
    archive: Archive,
) -> int:
    """Write each partition of ``df`` to its named archive of ``table`` in one Spark job and return the row count.

    ``df`` must have the ``PARTITION`` column. Stored rows are already partitioned, so there is no shuffle, and they
    are scanned only once: the write itself computes their count and checksum. The drafts are read back and verified
    against these, then published oldest first. ``ExportFailed`` reports the partition at which the export stopped.
    """
    if not names:
        return 0
    definition = layout.table(table)
    partition = min(names)
    archived = []
    checksum = Checksum()
    df = df.select(*map(quoted, definition.schema.names), PARTITION)
    try:
        with archive.drafts_of(checksum.on(df)) as (drafts, draft_df):
            mismatched = (
                []
                if checksum.matches(draft_df)
                else find_mismatched_partitions(df, draft_df, definition.schema)
            )
            for partition in sorted({*drafts, *mismatched}):
                if partition in mismatched:
                    raise VerificationFailed("the copy differs from the partition")
                archive.publish(drafts[partition], names[partition], definition)
                archived.append(partition)
    except Exception as error:
        raise ExportFailed(
            table, partition, layout.boundaries.upper(partition), error, archived
        ) from error
    return checksum["rows"]


def _find_archives(
    layout: Layout, table: str, partitions: Sequence[int], archive: Archive
) -> dict[str, int]:
    """Map the name of each existing archive and supplement of the given partitions to its partition number."""
    partition_by_name = {
        name: partition
        for partition, name in archive_names(layout, table, partitions).items()
    }
    return {
        name: partition_by_name[supplemented(name)]
        for name in archive.names()
        if supplemented(name) in partition_by_name
    }


def _seal_marker_key(table: str) -> str:
    return f"sealed/{table}"


def seal_archives(
    change: Change,
    layout: Layout,
    table: str,
    partitions: Sequence[int],
    archive: Archive,
) -> None:
    """Record that the archived rows of these ``layout`` partitions were purged, in the same change as the purge.

    Rows that arrive later are treated as new, even if they match an archived row in every column. The
    marker is retained for as long as a partition maps to the archive's name.
    """
    current_names = set(
        archive_names(layout, table, layout.boundaries.numbers).values()
    )
    previously_sealed = change.base.layout.marks.get(_seal_marker_key(table), {})
    sealed = {
        name: stamp
        for name, stamp in previously_sealed.items()
        if supplemented(name) in current_names
    }
    sealed |= {
        name: archive.stamp(name)
        for name in _find_archives(layout, table, partitions, archive)
    }
    change.mark(_seal_marker_key(table), sealed or None)


def _read_with_partition_numbers(
    layout: Layout, table: str, partition_by_name: Mapping[str, int], archive: Archive
) -> DataFrame:
    lookup_df = create_small_df(
        archive.spark,
        partition_by_name.items(),
        f"{ARCHIVE_NAME} string, {PARTITION} int",
    )
    return archive.read(layout.table(table), list(partition_by_name)).join(
        lookup_df, ARCHIVE_NAME
    )


def read_archives(
    layout: Layout, table: str, partitions: Sequence[int], archive: Archive
) -> DataFrame:
    """Read the archived rows of the given partitions, taking ``PARTITION`` from each row's archive or supplement."""
    return _read_with_partition_numbers(
        layout, table, _find_archives(layout, table, partitions, archive), archive
    )


def _read_unsealed(
    layout: Layout, table: str, partitions: Sequence[int], archive: Archive
) -> DataFrame:
    """Like ``read_archives``, but read only the unsealed archives, whose source rows may still be in the table."""
    sealed = layout.marks.get(_seal_marker_key(table), {})
    partition_by_name = _find_archives(layout, table, partitions, archive)
    unsealed = {
        name: partition
        for name, partition in partition_by_name.items()
        if sealed.get(name) != archive.stamp(name)
    }
    return _read_with_partition_numbers(layout, table, unsealed, archive)


def archive_stats(
    layout: Layout, table: str, archive: Archive, *measures: Column
) -> DataFrame:
    """Return ``partition_stats`` for each archive, with the partition numbers of the ``layout`` it came from."""
    archived_df = read_archives(layout, table, layout.boundaries.numbers, archive)
    archived_table = KeyedTable(table, archived_df, layout.table(table).key)
    name_col = F.min(ARCHIVE_NAME).alias("archive_name")
    return partition_stats(
        archived_table, layout.boundaries, name_col, *measures, with_empty=False
    )


def verify_archives(
    snapshot: Snapshot,
    table: str,
    partitions: Sequence[int],
    archive: Archive,
    source: str | None = None,
) -> DataFrame:
    """Compare the given partitions with their archives using ``compare_rows``."""
    return compare_rows(
        snapshot.placed(source or table, partitions),
        read_archives(snapshot.layout, table, partitions, archive),
        snapshot.layout.table(table).schema,
    )


class ArchiveResult(NamedTuple):
    """The number of rows exported, and per partition the number of ``late`` rows missing from its existing archive."""

    rows: int
    late: dict[int, int]


def archive_and_check_partitions(
    snapshot: Snapshot,
    table: str,
    partitions: Sequence[int],
    archive: Archive,
    source: str | None = None,
) -> ArchiveResult:
    """Archive the given partitions and count late-arriving rows. Partitions with late rows must not be purged yet."""
    layout, (outcomes, rows_written) = snapshot.layout, _export(
        snapshot, table, partitions, archive, source
    )
    non_empty = layout.partitions(source or table)
    to_verify = [
        p
        for p, outcome in outcomes.items()
        if outcome is StepName.ARCHIVE_EXISTS and p in non_empty
    ]
    if not to_verify:
        return ArchiveResult(rows_written, {})
    source_df = snapshot.placed(source or table, to_verify)
    return ArchiveResult(
        rows_written,
        count_unarchived_rows(layout, table, source_df, to_verify, archive),
    )


def count_unarchived_rows(
    layout: Layout,
    table: str,
    df: DataFrame,
    partitions: Sequence[int],
    archive: Archive,
) -> dict[int, int]:
    """Count the rows of ``df`` missing from each partition's unsealed archives, omitting partitions with none."""
    comparison_df = compare_rows(
        df,
        _read_unsealed(layout, table, partitions, archive),
        layout.table(table).schema,
    )
    return dict(
        sorted(
            comparison_df.filter("missing_rows > 0")
            .select("partition_number", "missing_rows")
            .collect()
        )
    )


def write_supplements(
    layout: Layout,
    table: str,
    df: DataFrame,
    partitions: Sequence[int],
    archive: Archive,
) -> int:
    """Write the late-arriving rows of ``df`` to supplements alongside the existing archives and return their count."""
    archived_df = _read_unsealed(layout, table, partitions, archive)
    existing_names = set(archive.names())
    late_df = find_missing_rows(df, archived_df, layout.table(table).schema)
    names = {
        p: supplement_name(name, existing_names)
        for p, name in archive_names(layout, table, partitions).items()
    }
    return write_archives(
        layout,
        table,
        materialize(late_df.hint("rebalance", PARTITION), "late_rows"),
        names,
        archive,
    )


@retried
def restore_archives(
    family: Family,
    table: str,
    archive: Archive,
    names: list[str] | None = None,
    into_occupied: bool = False,
) -> list[int]:
    """Restore archives using the current partition boundaries and return the partitions that received rows.

    Nothing is changed if an archive has a different schema or a target partition is not empty. ``into_occupied``
    skips the latter check; the caller then guarantees that no archived row is still live. Restored rows expire
    again on the next run, so extend or pause the retention policy first.
    """
    with changing(family) as change:
        layout = change.base.layout
        written = change.add(
            table, archive.read(layout.table(table), names).drop(ARCHIVE_NAME)
        )
        target_partitions = set(map(layout.partition_of, written))
        if not into_occupied and (
            occupied := sorted(target_partitions.intersection(layout.partitions(table)))
        ):
            raise PartitionNotEmpty(
                f"partitions {occupied} of {table} already hold rows"
            )
        change.rely_on(table, target_partitions)
        sealed = layout.marks.get(_seal_marker_key(table), {})
        still_sealed = {
            name: stamp
            for name, stamp in sealed.items()
            if names is not None and name not in names
        }
        change.mark(_seal_marker_key(table), still_sealed or None)
        return sorted(target_partitions)


def read_full_history(snapshot: Snapshot, table: str, archive: Archive) -> DataFrame:
    """Return the union of the table and its archives. ``ARCHIVE_NAME`` is null for live rows.

    Rows are not deduplicated: one that is in both, e.g. after a restore or between export and purge, appears twice.
    """
    archived_df = archive.read(snapshot.layout.table(table))
    return (
        snapshot.placed(table)
        .drop(PARTITION)
        .unionByName(archived_df, allowMissingColumns=True)
    )
