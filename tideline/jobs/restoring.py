"""Restore archived partitions into a plain table, making them visible to its existing readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.errors import (
    InvalidSetup,
    PartitionNotEmpty,
    SchemaMismatch,
    VerificationFailed,
)
from tideline.functions.boundaries import PARTITION, Boundary
from tideline.functions.names import quoted, supplemented
from tideline.operators.verification import Checksum, compare_rows
from tideline.sources.archive import Archive
from tideline.sources.layout import Table
from tideline.sources.plain_tables import PlainTable


def restore_in_place(
    table: PlainTable, archive: Archive, names: Sequence[str] | None = None
) -> set[Boundary | None]:
    """Restore the named archives (by default, all of the table's) and their supplements; return the partition values added.

    Rows are written to a hidden folder inside the table and verified. Each partition is then published with a single
    rename, so readers never see a partial partition. An existing partition that contains all its archived rows is
    skipped, so a rerun can finish an interrupted restore. Nothing changes if an existing partition is missing archived
    rows or a column's type differs. Restored rows expire again on the next run, so extend or pause the policy first.

    For a SQL catalog table, all partitions are registered in one statement after the renames. If a dropped partition's
    folder has not been deleted yet, it is re-registered, provided that it contains all its archived rows.
    """
    if not (archive_names := _with_supplements(table, archive, names)):
        return set()
    archived_df = table.spark.read.parquet(
        *map(archive.folder.uri_of, archive_names), mergeSchema=True
    )
    _check_schema_compatible(table, archived_df.schema)
    checksum = Checksum()
    with table.drafts_of(
        checksum.on(archived_df.hint("rebalance", table.key.name))
    ) as (drafts, draft_df):
        if not checksum.matches(draft_df):
            raise VerificationFailed(
                f"the copy of the archives of {table.name} differs from them"
            )
        if existing := table.partitions().intersection(drafts):
            _check_restored(
                table, table.rows(existing), draft_df.filter(table.is_among(existing))
            )
        missing = {
            value: draft for value, draft in drafts.items() if value not in existing
        }
        if blocked := {
            value: draft for value, draft in missing.items() if table.is_blocked(draft)
        }:
            orphaned_df = table.rows_blocking(blocked.values(), draft_df.schema)
            _check_restored(
                table, orphaned_df, draft_df.filter(table.is_among(blocked))
            )
        for value in missing.keys() - blocked:
            table.publish(drafts[value])
        table.announce(missing.values())
        return set(missing)


def _with_supplements(
    table: PlainTable, archive: Archive, names: Sequence[str] | None
) -> list[str]:
    table_archives = archive.names(
        Table(table.name, StructType([table.key]), table.key.name)
    )
    if unknown := sorted(
        set(names or ()).difference(map(supplemented, table_archives))
    ):
        raise InvalidSetup(f"{table.name} has no archives {unknown}")
    return [
        name for name in table_archives if names is None or supplemented(name) in names
    ]


def _check_schema_compatible(table: PlainTable, archive_schema: StructType) -> None:
    """Reject missing partition columns and type changes. Added or dropped columns are allowed, as in plain Parquet."""
    partition_columns = table.levels()
    archive_types = {field.name: field.dataType for field in archive_schema}
    if missing := [
        column for column in partition_columns if column not in archive_types
    ]:
        raise SchemaMismatch(
            f"the archives of {table.name} lack its partitioning columns {missing}"
        )
    for field in table.structure():
        if (
            field.name not in partition_columns
            and archive_types.get(field.name, field.dataType) != field.dataType
        ):
            raise SchemaMismatch(
                f"column {field.name} of {table.name} has another type in its archives"
            )


def _check_restored(
    table: PlainTable, existing_df: DataFrame, archived_df: DataFrame
) -> None:
    columns = [*map(quoted, archived_df.columns), F.lit(1).alias(PARTITION)]
    aligned_df = existing_df.unionByName(
        archived_df.limit(0), allowMissingColumns=True
    ).select(columns)
    if (
        not compare_rows(archived_df.select(columns), aligned_df, archived_df.schema)
        .filter("missing_rows > 0")
        .isEmpty()
    ):
        raise PartitionNotEmpty(
            f"{table.name} already has partitions that hold other rows than their archives"
        )
