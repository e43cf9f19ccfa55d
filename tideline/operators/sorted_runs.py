"""Find overlapping files in a clustered table with a sweep over their key ranges.

Each write produces a sorted run: a sequence of files in key order. A late load adds another run, but it usually
overlaps only a few files of the first, and only those files need to be merged with it.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION
from tideline.functions.names import quoted
from tideline.sources.family import Snapshot
from tideline.sources.layout import FILE, RANGE_START, ROW_INDEX, WRITE_ID, series_of


class OverlapGroup(NamedTuple):
    """Folders whose key ranges overlap no other group. They need a merge or sort unless ``is_ordered`` is true."""

    folders: list[str]
    is_ordered: bool


def get_file_key_ranges(
    snapshot: Snapshot, table: str, folders: list[str]
) -> DataFrame:
    """Return the ``row_count`` and the ranks of the ``first`` and ``last`` keys for each file in ``folders``.

    Keys are dense-ranked per partition in clustering order, so ranks work for any key type and sort direction.
    Only the key columns are read, and the scan is reduced to two rows per file.
    """
    sort_keys = snapshot.layout.table(table).order
    file_cols = [PARTITION, WRITE_ID, RANGE_START, FILE]
    endpoint_keys = [
        F.struct(
            *(
                agg_func(quoted(key.column), ROW_INDEX).alias(key.column)
                for key in sort_keys
            )
        )
        for agg_func in (F.min_by, F.max_by)
    ]
    by_file = snapshot.scan(table, folders, positions=True).groupBy(*file_cols)
    endpoints_df = by_file.agg(
        F.count("*").alias("_rows"), F.array(*endpoint_keys).alias("_ends")
    ).select("*", F.inline("_ends"))
    rank = F.dense_rank().over(
        Window.partitionBy(PARTITION).orderBy(*(key.ordering() for key in sort_keys))
    )
    ranked_df = endpoints_df.select(
        *file_cols, F.col("_rows").alias("row_count"), rank.alias("rank")
    )
    return ranked_df.groupBy(*file_cols, "row_count").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )


def find_overlap_groups(
    snapshot: Snapshot, table: str, partitions: Sequence[int]
) -> dict[int, list[OverlapGroup]]:
    """Return the overlap groups for each storage range of the given partitions, in clustering order.

    A range is not scanned if it comes from a single sorted write, or if it has unsorted rows and so forms one group.
    """
    layout = snapshot.layout
    clustering_tag = snapshot.layout.table(table).clustering_tag
    folders_by_range = defaultdict(list)
    storage_boundaries = layout.filing
    for folder in sorted(layout.folders(table, partitions)):
        folders_by_range[storage_boundaries.number_of(layout.start_of(folder))].append(
            folder
        )
    unsorted_ranges = {
        number
        for number, folders in folders_by_range.items()
        if any(clustering_tag not in folder for folder in folders)
    }
    multi_run_ranges = [
        folders
        for number, folders in folders_by_range.items()
        if number not in unsorted_ranges and len({*map(series_of, folders)}) > 1
    ]
    group_ids = _assign_overlap_groups(
        snapshot, table, [folder for folders in multi_run_ranges for folder in folders]
    )

    def build_groups(folders: list[str]) -> list[OverlapGroup]:
        folders_by_group = defaultdict(list)
        for index, folder in enumerate(folders):
            folders_by_group[group_ids.get(folder, index)].append(folder)
        return [
            OverlapGroup(members, len(members) == 1)
            for _, members in sorted(folders_by_group.items())
        ]

    return {
        number: (
            [OverlapGroup(folders, False)]
            if number in unsorted_ranges
            else build_groups(folders)
        )
        for number, folders in folders_by_range.items()
    }


def _assign_overlap_groups(
    snapshot: Snapshot, table: str, folders: list[str]
) -> dict[str, int]:
    """Map each folder to a group ID. A folder starts a new group if no earlier folder extends past its first key."""
    if not folders:
        return {}
    by_folder = get_file_key_ranges(snapshot, table, folders).groupBy(
        WRITE_ID, RANGE_START
    )
    key_ranges_df = by_folder.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window = Window.partitionBy(snapshot.layout.filing.route(RANGE_START)).orderBy(
        "first", "last", WRITE_ID
    )
    previous_max_rank = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = key_ranges_df.withColumn("opens", F.col("first") >= previous_max_rank)
    group_ids_df = flagged_df.withColumn("stretch", F.count_if("opens").over(window))
    return {
        folder: group_id
        for folder, (group_id,) in snapshot.per_folder(
            group_ids_df, folders, F.max("stretch")
        ).items()
    }
