"""Measure a table family's storage usage from its files rather than its metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.names import sanitize_folder_name
from tideline.session import create_small_df
from tideline.sources.family import Snapshot
from tideline.sources.layout import WRITE_ID

# In order: in use, in use but expired, released and pending deletion, and orphaned (not tracked by any commit).
FILE_STATES = ("kept", "expired", "released", "leftover")


def list_stored_files(snapshot: Snapshot, expired: Sequence[int] = ()) -> DataFrame:
    """List all of the family's data files, including unused ones, with ``table_name`` and one of ``FILE_STATES``."""
    layout = snapshot.layout
    spark = snapshot.family.spark
    expired_folders = {
        folder for table in layout.members for folder in layout.folders(table, expired)
    }
    tracked_folders = [(folder, None, "released") for folder in layout.released] + [
        (folder, name, "expired" if folder in expired_folders else "kept")
        for name, table in layout.tables.items()
        for folder in table.folders
    ]
    # Attribute unreferenced folders to the table they were originally written for.
    writers_df = create_small_df(
        spark,
        {sanitize_folder_name(name): name for name in layout.tables}.items(),
        "writer string, owner string",
    )
    return (
        snapshot.family.listing.files()
        .join(
            create_small_df(
                spark, tracked_folders, "folder string, holder string, state string"
            ),
            "folder",
            "left",
        )
        .withColumn("writer", F.regexp_extract("folder", f"^{WRITE_ID}=([^-]*)", 1))
        .join(writers_df, "writer", "left")
        .select(
            F.coalesce("holder", "owner", "writer").alias("table_name"),
            "folder",
            "name",
            "length",
            "state",
        )
        .fillna("leftover", ["state"])
    )


def space_used(
    snapshot: Snapshot, expired: Sequence[int] = (), count_rows: bool = False
) -> DataFrame:
    """Return ``bytes_stored`` and ``bytes_<state>`` for each of ``FILE_STATES`` per table, including empty tables.

    ``count_rows`` adds ``rows_stored``, read from the footers of all stored files.
    """
    files_df = list_stored_files(snapshot, expired)
    family = snapshot.family
    metrics = {"bytes_stored": "length"} | {
        f"bytes_{state}": f"IF(state = '{state}', length, 0)" for state in FILE_STATES
    }
    if count_rows:
        footers_df = family.listing.footers(
            family.listing.files().select("folder").distinct()
        )
        files_df = files_df.join(footers_df.select("name", "row_count"), "name")
        metrics["rows_stored"] = "row_count"
    tables_df = create_small_df(
        family.spark, zip(snapshot.layout.tables), "table_name string"
    )
    agg_exprs = (
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in metrics.items()
    )
    return (
        files_df.unionByName(tables_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*agg_exprs)
    )
