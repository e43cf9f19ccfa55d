"""Report warehouse storage usage by joining a single file listing with the folders that each family references.

The report shows what the next scheduled run will purge and what earlier runs have left for a cleanup job. Folder
names are never collected to the driver, so that job can consume its work list as a table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.fleet.inventory import Inventory
from tideline.fleet.tail import SLOT_KEY, get_managed_slots
from tideline.sources.folders import open_folder
from tideline.sources.scratch import materialize
from tideline.sources.warehouse import Warehouse

STATE_SQL = """
    CASE WHEN is_expired THEN 'expired' WHEN table_name IS NOT NULL THEN 'kept'
    WHEN is_released THEN 'released' ELSE 'leftover' END"""

SPACE_AGGREGATES = {
    "file_count": "count(*)",
    "size_bytes": "sum(length)",
    "row_count": "sum(row_count)",
}


def warehouse_folders(
    warehouse: Warehouse, policies: DataFrame, now: datetime, count_rows: bool = False
) -> DataFrame:
    """List every folder that has data files, with its family, ``uri``, ``state``, ``file_count`` and ``size_bytes``.

    A folder referenced by ``table_name`` is ``expired`` if a runnable policy would purge it at ``now``, else ``kept``.
    Unreferenced folders are either ``released`` (safe to delete) or ``leftover`` (uncommitted, because their job was
    killed or is still running). ``count_rows`` adds ``row_count`` from the file footers, which must be intact.
    """
    inventory = Inventory(warehouse, policies)
    metrics = _measures(count_rows)
    files = inventory.listing.files()
    if count_rows:
        files = inventory.listing.footers(files.select("folder").distinct())
    # List storage before reading the layouts, so a load that commits in between is not reported as leftover.
    folder_stats = materialize(
        files.groupBy("folder").agg(
            *(F.expr(SPACE_AGGREGATES[name]).alias(name) for name in metrics)
        ),
        "stored",
    )

    expired_slots = get_managed_slots(inventory.catalog, now).filter(
        "boundary < cutoff"
    )
    member_folders = inventory.placed_folders.join(
        inventory.catalog.members, "table_id", "left_semi"
    )
    state_lookups = (
        inventory.live_folders.select("folder", "table_name"),
        member_folders.join(expired_slots, SLOT_KEY, "left_semi").selectExpr(
            "folder", "true AS is_expired"
        ),
        inventory.released_folders.distinct().selectExpr(
            "folder", "true AS is_released"
        ),
    )
    for lookup in state_lookups:
        folder_stats = folder_stats.join(lookup, "folder", "left")
    root = open_folder(warehouse.spark, warehouse.families_path)
    return folder_stats.withColumn(
        "uri", F.concat(F.lit(root.uri_of("")), "folder")
    ).selectExpr(
        "url_decode(split_part(folder, '/', 1)) AS db_name",
        "url_decode(split_part(folder, '/', 2)) AS function_name",
        "table_name",
        f"{STATE_SQL} AS state",
        "uri",
        *metrics,
    )


def space_by_state(folders: DataFrame) -> DataFrame:
    """Aggregate the output of ``warehouse_folders`` by family, table and state."""
    totals = (
        F.sum(name).alias(name) for name in _measures("row_count" in folders.columns)
    )
    group_keys = ["db_name", "function_name", "table_name", "state"]
    return folders.groupBy(group_keys).agg(F.count("*").alias("folder_count"), *totals)


def _measures(count_rows: bool) -> list[str]:
    return [name for name in SPACE_AGGREGATES if count_rows or name != "row_count"]
