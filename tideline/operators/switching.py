"""Truncate partitions and switch them between a table and its staging table.

Each operation is a single commit that reassigns folders without rewriting rows, regardless of partition size.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import functions as F

from tideline.errors import ConstraintViolated, PartitionNotEmpty, SchemaMismatch
from tideline.functions.boundaries import PARTITION
from tideline.functions.names import staging_name
from tideline.operators.census import count_stored_rows
from tideline.operators.unique_keys import keep_first_stable, count_duplicate_keys
from tideline.plans.steps import RowCounts
from tideline.sources.change import Change, changing, retried
from tideline.sources.family import Family
from tideline.sources.layout import Layout

logger = logging.getLogger(__name__)

# Set while a purge has expired rows in staging tables. The value records whether the purge created those tables.
STAGED_MARKER = "purge/staged"


@retried
def truncate_partitions(family: Family, partitions: Sequence[int]) -> RowCounts:
    """Truncate the given partitions in every member table and return the deleted row counts."""
    with changing(family) as change:
        layout = change.base.layout
        for table in layout.members:
            change.drop(table, layout.folders(table, partitions))
        return count_stored_rows(change.base, layout.members, partitions)


def create_staging(family: Family, table: str) -> str:
    """Create an empty, reusable staging table with the same definition as ``table``."""
    return switch_out(family, table, [], anew=True)


def stage_folders(change: Change, table: str, folders: list[str], anew: bool) -> str:
    """Move ``folders`` to the staging table, replacing its contents, and return its name.

    If ``anew`` is true, the staging table is created; otherwise it must exist with a matching schema and key.
    """
    layout = change.base.layout
    staging_table = staging_name(table)
    if STAGED_MARKER in layout.marks:
        raise PartitionNotEmpty(
            f"{staging_table} holds the rows of a purge that has not finished"
        )
    if anew:
        change.create_table(replace(layout.table(table), name=staging_table))
    else:
        _validate_staging_table(layout, table)
        change.drop(staging_table, layout.folders(staging_table))
    change.move(table, staging_table, folders)
    return staging_table


@retried
def switch_out(
    family: Family, table: str, partitions: Sequence[int], anew: bool = False
) -> str:
    """Truncate the staging table, move the given partitions into it and return its name."""
    with changing(family) as change:
        return stage_folders(
            change, table, change.base.layout.folders(table, partitions), anew
        )


class SwitchInResult(NamedTuple):
    moved: list[int]
    refused: dict[int, PartitionNotEmpty]


@retried
def switch_in(
    family: Family,
    table: str,
    partitions: Iterable[int] | None = None,
    strict: bool = True,
) -> SwitchInResult:
    """Move staged partitions into the table, rejecting any whose target partition is not empty.

    With ``strict``, the first rejection is raised and nothing is moved. Otherwise rejections are logged and
    returned, and the remaining partitions are moved. Rows are rewritten only if the table ignores duplicates
    and a staged partition has duplicate keys, in which case the first row per key is kept.
    """
    with changing(family) as change:
        snapshot = change.base
        layout = change.base.layout
        staging_table = staging_name(table)
        _validate_staging_table(layout, table)
        staged_partitions = set(layout.partitions(staging_table))
        requested_partitions = (
            staged_partitions
            if partitions is None
            else staged_partitions.intersection(partitions)
        )
        conflicts = {
            number: PartitionNotEmpty(
                f"partition {number} of {table} already holds rows"
            )
            for number in sorted(
                requested_partitions.intersection(layout.partitions(table))
            )
        }
        for error in conflicts.values():
            if strict:
                raise error
            logger.error("%s", error)
        partitions_to_move = sorted(requested_partitions.difference(conflicts))
        expected_partition = snapshot.boundaries.route(layout.table(table).key)
        if (
            partitions_to_move
            and snapshot.placed(staging_table, partitions_to_move)
            .filter(expected_partition != F.col(PARTITION))
            .count()
        ):
            raise ConstraintViolated(
                f"{staging_table} holds rows outside their partition's range"
            )
        change.rely_on(table, partitions_to_move)
        deduplicated_partitions = (
            _insert_deduplicated_partitions(
                change, staging_table, table, partitions_to_move
            )
            if layout.table(table).ignore_duplicates
            else ()
        )
        change.move(
            staging_table,
            table,
            layout.folders(
                staging_table,
                set(partitions_to_move).difference(deduplicated_partitions),
            ),
        )
        return SwitchInResult(partitions_to_move, conflicts)


def _insert_deduplicated_partitions(
    change: Change, staging_table: str, table_name: str, partitions: Sequence[int]
) -> list[int]:
    """Deduplicate and insert the staged partitions that have duplicate keys, and return their numbers."""
    snapshot = change.base
    table = change.table(table_name)
    duplicate_keys_df = count_duplicate_keys(
        snapshot.placed(staging_table, partitions), [PARTITION, *table.unique_key]
    )
    partitions_with_duplicates = [
        number for (number,) in duplicate_keys_df.select(PARTITION).distinct().collect()
    ]
    change.found_unique(
        table_name,
        snapshot.layout.folders(
            staging_table, set(partitions).difference(partitions_with_duplicates)
        ),
    )
    if partitions_with_duplicates:
        change.add(
            table_name,
            keep_first_stable(
                snapshot.placed(staging_table, partitions_with_duplicates),
                table.unique_key,
                table.first_by,
            ),
        )
        change.drop(
            staging_table,
            snapshot.layout.folders(staging_table, partitions_with_duplicates),
        )
    return partitions_with_duplicates


def _validate_staging_table(layout: Layout, table_name: str) -> None:
    table = layout.table(table_name)
    staging_table = layout.table(staging_name(table_name))
    table.check_structure(staging_table.schema, staging_table.name)
    if staging_table.key != table.key:
        raise SchemaMismatch(
            f"{staging_table.name} is partitioned by {staging_table.key}, not {table.key}"
        )
