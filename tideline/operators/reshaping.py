"""Merge, split or replace the partition boundaries of a stored family.

A merge moves no data, since each folder still lies within the wider range. A split rewrites only the folders
that actually contain rows beyond the new boundary, so adding empty future partitions touches no data files.
"""

from collections.abc import Callable, Collection

from pyspark.sql import functions as F

from tideline.functions.boundaries import Boundaries, Boundary
from tideline.operators.rewriting import rewrite
from tideline.session import run_in_parallel
from tideline.sources.change import changing, retried
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import RANGE_START


def merge_boundaries(family: Family, boundaries: Collection[Boundary]) -> None:
    """Remove boundaries, merging the partitions on either side of each one."""
    reshape(family, drop=boundaries)


def split_boundaries(
    family: Family,
    boundaries: Collection[Boundary],
    before_table: Callable[[str], None] | None = None,
) -> int:
    """Add boundaries and return the number of existing rows moved into the new partitions."""
    return reshape(family, add=boundaries, before_table=before_table)


def replace_boundaries(family: Family, boundaries: Boundaries) -> int:
    """Repartition a family onto new boundaries, for example after its partition unit changes."""
    obsolete = set(family.layout().boundaries.values).difference(boundaries.values)
    return reshape(family, add=boundaries.values, drop=obsolete)


@retried
def reshape(
    family: Family,
    add: Collection[Boundary] = (),
    drop: Collection[Boundary] = (),
    before_table: Callable[[str], None] | None = None,
) -> int:
    """Add and drop boundaries, and return the number of rows moved to a different partition.

    New boundaries are announced first, after which every writer also partitions its output by them. Each
    table's existing folders are then rewritten where needed, and the boundaries take effect last. The family
    therefore stays consistent if interrupted at any point, and concurrent loads cannot starve a split.
    """
    with changing(family) as announcement:
        announcement.announce(add)
    base = announcement.result
    target = base.boundaries.changed(add, drop)

    def repartition_table(table: str) -> int:
        if before_table is not None:
            before_table(table)
        move_counts = _count_rows_to_move(base, table, target)
        with changing(family, base) as change:
            rewrite(change, table, list(move_counts))
        return sum(move_counts.values())

    moved_per_table = run_in_parallel(
        family.spark, repartition_table, base.layout.partitioned if add else []
    )
    with changing(family, base) as cutover:
        cutover.set_boundaries(target)
    return sum(moved_per_table)


def _count_rows_to_move(
    base: Snapshot, table: str, target: Boundaries
) -> dict[str, int]:
    """Count, per folder, the rows that ``target`` assigns to a different partition than the folder itself."""
    folders = base.layout.folders(table, base.boundaries.cut_by(target))
    key = base.layout.table(table).key
    if not folders:
        return {}
    new_partitions = {
        target.number_of(boundary)
        for boundary in set(target.values) - set(base.boundaries.values)
    }
    # The range predicate is logically redundant, but lets file statistics skip most of the data.
    must_move = target.holds(key, new_partitions) & (
        target.route(key) != target.route(RANGE_START)
    )
    counts = base.per_folder(
        base.scan(table, folders).filter(must_move), folders, F.count("*")
    )
    return {folder: row_count for folder, (row_count,) in counts.items()}
