"""Apply all policies at once to a table shared by all families, such as a central log.

Each row identifies its database and function, and expires with its partition under that function's boundaries. The
number of joins is independent of the number of families, and no boundaries are collected to the driver.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.errors import InvalidSetup, PoliciesFailed, VerificationFailed
from tideline.fleet.policies import resolve_policies
from tideline.functions.boundaries import PARTITION
from tideline.functions.names import quoted
from tideline.operators.groups import skew_safe_join
from tideline.operators.range_join import UPPER_BOUND, join_ranges
from tideline.operators.verification import Checksum
from tideline.plans.steps import StepName
from tideline.sources.audit_log import AuditLog
from tideline.sources.catalog import FUNCTION_KEY_COLUMNS, Catalog
from tideline.sources.folders import Folder, open_folder
from tideline.sources.scratch import materialize
from tideline.sources.tables import KeyedTable

# The id of the row's partition function; null if the function is not in the catalog.
FUNCTION_COLUMN = "_function"

# Extra columns added to archived rows, mapped to their source columns.
LINEAGE_COLUMNS = {"function_id": FUNCTION_COLUMN, "upper_boundary": UPPER_BOUND}

# Output folder names.
LIVE = "live"
ARCHIVED = "archived"


class SharedPurgeResult(NamedTuple):
    """The result of a shared table purge: a summary, an error listing any failed functions, and the output tables.

    ``purges`` has one row per function and non-empty expired partition. ``live`` and ``archived`` are None in a dry run.
    """

    purges: DataFrame
    error: PoliciesFailed | None
    live: DataFrame | None = None
    archived: DataFrame | None = None


def assign_partitions_by_function(table: KeyedTable, catalog: Catalog) -> DataFrame:
    """Add ``FUNCTION_COLUMN`` to each row, plus its partition and time bounds under that function's boundaries."""
    join_key = F.struct(
        *(F.lower(column).alias(column) for column in FUNCTION_KEY_COLUMNS)
    )
    functions_df = catalog.functions.select(
        join_key.alias("_name"), F.col("function_id").alias(FUNCTION_COLUMN)
    )
    joined_df = skew_safe_join(
        table.rows.withColumn("_name", join_key), functions_df, ["_name"], "left"
    ).drop("_name")
    return join_ranges(
        joined_df,
        table.key,
        catalog.slots.withColumnRenamed("function_id", FUNCTION_COLUMN),
        [FUNCTION_COLUMN],
    )


def purge_shared_table(
    table: KeyedTable,
    catalog: Catalog,
    now: datetime,
    *,
    target: str | None = None,
    log: AuditLog | None = None,
    dry_run: bool = True,
) -> SharedPurgeResult:
    """Split a table with ``db_name`` and ``function_name`` columns into retained, archived and dropped rows.

    A real run writes ``<target>/archived``, with added ``function_id`` and ``upper_boundary`` columns, and then
    ``<target>/live``. Each output is published only after it has been read back and verified, so the purged table
    never exists before the archive does. The input is not modified. Rows are always retained if their function
    is unknown or its policy is missing, paused or invalid.
    """
    policies_df = materialize(
        resolve_policies(catalog, now).filter("is_active"), "policies"
    )
    invalid_df = policies_df.filter("fault IS NOT NULL").select(
        "policy_id", "given_name"
    )
    failed_functions = [name for _, name in sorted(invalid_df.collect())]
    rule = F.struct(*FUNCTION_KEY_COLUMNS, "cutoff", "is_archive").alias("_rule")
    rules_df = policies_df.filter("fault IS NULL").select(
        F.col("function_id").alias(FUNCTION_COLUMN), rule
    )
    joined_df = skew_safe_join(
        assign_partitions_by_function(table, catalog),
        rules_df,
        [FUNCTION_COLUMN],
        "left",
    )
    is_expired = F.coalesce(F.col(UPPER_BOUND) < F.col("_rule.cutoff"), F.lit(False))
    purges_df = (
        joined_df.filter(is_expired)
        .groupBy("_rule", PARTITION, UPPER_BOUND)
        .count()
        .select(
            *(f"_rule.{name}" for name in [*FUNCTION_KEY_COLUMNS, "is_archive"]),
            F.lit(table.name).alias("table_name"),
            F.col(PARTITION).alias("partition_number"),
            F.col(UPPER_BOUND).alias("boundary_time"),
            F.col("count").alias("row_total"),
        )
    )
    result = SharedPurgeResult(
        purges_df, PoliciesFailed(failed_functions) if failed_functions else None
    )
    if dry_run:
        return result
    if target is None or log is None:
        raise InvalidSetup("a real run needs a target folder and an audit log")
    folder = open_folder(table.rows.sparkSession, target)
    columns = list(map(quoted, table.rows.columns))
    if folder.exists(LIVE) or folder.exists(ARCHIVED):
        raise InvalidSetup(f"{target} holds the result of an earlier run")
    if conflicting_columns := LINEAGE_COLUMNS.keys() & set(
        map(str.lower, table.rows.columns)
    ):
        raise InvalidSetup(
            f"{table.name} has columns that its archive needs for itself: {sorted(conflicting_columns)}"
        )

    purges_df = materialize(purges_df, "purges")
    exports_df = purges_df.filter("is_archive").withColumn(
        "physical_name", F.lit(folder.uri_of(ARCHIVED))
    )
    log.append_all(StepName.ARCHIVE, exports_df)
    lineage_columns = (
        F.col(source).alias(name) for name, source in LINEAGE_COLUMNS.items()
    )
    to_archive_df = joined_df.filter(is_expired & F.col("_rule.is_archive")).select(
        *columns, *lineage_columns
    )
    archived_df = _write_and_verify(to_archive_df.hint("rebalance"), folder, ARCHIVED)
    log.append_all(StepName.TRUNCATE_PARTITION, purges_df)
    live_df = _write_and_verify(
        joined_df.filter(~is_expired).select(*columns), folder, LIVE
    )
    return result._replace(purges=purges_df, live=live_df, archived=archived_df)


def _write_and_verify(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    draft = folder.claim("draft-")
    checksum = Checksum()
    reader = df.sparkSession.read.schema(df.schema)
    try:
        folder.write_rows(checksum.on(df), draft, [])
        if not checksum.matches(reader.parquet(folder.uri_of(draft))):
            raise VerificationFailed(
                f"the files for {folder.uri_of(name)} differ from their rows"
            )
        folder.publish(draft, name)
    finally:
        folder.discard(draft)
    return reader.parquet(folder.uri_of(name))
