"""Clustering and compaction: rewrite stored partitions without changing their rows."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.errors import VerificationFailed
from tideline.functions.boundaries import Boundaries
from tideline.operators.sorted_runs import OverlapGroup, find_overlap_groups
from tideline.operators.verification import find_mismatched_partitions
from tideline.session import run_in_parallel
from tideline.sources.change import (
    WriteDistribution,
    Change,
    Clustered,
    changing,
    retried,
    row_salt,
)
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import RANGE_START, SortKey

MB = 2**20
SMALL_FILE_BYTES = 64 * MB

# Compaction targets this multiple of the small-file threshold, since merged files compress better.
TARGET_FILE_SIZE_FACTOR = 2


class _CompactionGroup(NamedTuple):
    """Folders in storage range ``number`` that are to be compacted into ``files`` output files."""

    number: int
    folders: list[str]
    files: int
    leaves_others: bool = False


class _Size(NamedTuple):
    small_files: int = 0
    files: int = 0
    length: int = 0

    def __add__(self, other: "_Size") -> "_Size":
        return _Size(*map(sum, zip(self, other)))


def copy_folders(
    change: Change,
    table: str,
    folders: list[str],
    arrange: WriteDistribution | None = None,
    codec: str | None = None,
) -> list[str]:
    """Write a new copy of the folders' rows to the table, then read it back and verify it."""
    if not folders:
        return []
    base = change.base
    rows = base.scan(table, folders, positions=True)
    written = change.add(table, rows, arrange, codec)
    schema = base.layout.table(table).schema
    if mismatched := find_mismatched_partitions(
        rows, base.scan(table, written), schema
    ):
        raise VerificationFailed(
            f"the new files of {table} differ in partitions {mismatched}"
        )
    return written


def rewrite(
    change: Change,
    table: str,
    folders: list[str],
    arrange: WriteDistribution | None = None,
    codec: str | None = None,
) -> list[str]:
    """Replace folders with a verified copy of their rows, using the table's sort order and codec by default."""
    written = copy_folders(change, table, folders, arrange, codec)
    change.drop(table, folders)
    return written


@retried
def declare_layout(
    family: Family, table: str, order: Sequence[SortKey | str], codec: str = "zstd"
) -> None:
    """Set the clustering order and codec of the table and its staging table. All later writes use both."""
    sort_keys = tuple(SortKey(key) if isinstance(key, str) else key for key in order)
    with changing(family) as change:
        for name in change.base.layout.with_staging(table):
            change.alter_table(name, order=sort_keys, codec=codec)


@retried
def cluster_partitions(
    family: Family,
    table: str,
    partitions: Sequence[int],
    order: Sequence[SortKey | str],
    codec: str = "zstd",
) -> None:
    """Call ``declare_layout``, then rewrite any of the given partitions that do not match that layout yet.

    A large partition is written as several files that together form one sorted run.
    """
    declare_layout(family, table, order, codec)
    with changing(family) as change:
        groups_per_range = find_overlap_groups(change.base, table, partitions).values()
        groups_to_rewrite = (
            group
            for groups in groups_per_range
            if not all(g.is_ordered for g in groups)
            for group in groups
        )
        rewrite(
            change,
            table,
            [folder for group in groups_to_rewrite for folder in group.folders],
        )


def compact_partitions(
    family: Family,
    table: str,
    partitions: Sequence[int],
    codec: str | None = None,
    small_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact files until each of the given partitions has at most one file smaller than ``small_bytes``.

    In a clustered table, files with overlapping key ranges are also merged, regardless of size, so that each
    partition is a single sorted run again; the table keeps its declared codec. Folders with no small or overlapping
    files are left untouched, unless a small file has nothing else to merge with. Another pass is needed only if the
    data shrank to less than half its size, or if an in-progress partition split has divided a folder.
    """

    @retried
    def run_compaction_pass() -> bool:
        """Run one compaction pass and return whether another may be needed."""
        with changing(family) as change:
            base = change.base
            is_clustered = bool(change.table(table).order)
            folders = base.layout.folders(table, partitions)
            size_aggs = (
                F.count_if(F.col("length") < small_bytes),
                F.count("*"),
                F.sum("length"),
            )
            sizes = {
                folder: _Size(*size)
                for folder, size in base.per_folder(
                    base.files(folders), folders, *size_aggs
                ).items()
            }
            if is_clustered:
                overlaps_by_range = find_overlap_groups(base, table, partitions).items()
                groups = [
                    group
                    for entry in overlaps_by_range
                    for group in _plan_sorted_merges(*entry, sizes, small_bytes)
                ]
            else:
                groups = list(_plan_small_file_compaction(base, sizes, small_bytes))
            jobs = _plan_compaction_jobs(change, table, groups)
            new_codec = None if is_clustered else codec
            written = run_in_parallel(
                family.spark, lambda job: rewrite(change, table, *job, new_codec), jobs
            )
        return sum(map(len, written)) > len(groups) or any(
            group.files > 1 or group.leaves_others for group in groups
        )

    while run_compaction_pass():
        pass


def _total_size(sizes: Mapping[str, _Size], folders: Sequence[str]) -> _Size:
    return sum(map(sizes.get, folders), _Size())


def _target_file_count(size: _Size, small_bytes: int) -> int:
    return size.length // (TARGET_FILE_SIZE_FACTOR * small_bytes) or 1


def _plan_small_file_compaction(
    snapshot: Snapshot, sizes: Mapping[str, _Size], small_bytes: int
) -> Iterator[_CompactionGroup]:
    """For each storage range with more than one small file, yield a group of the folders that contain them."""
    folders_by_range = defaultdict(list)
    storage_boundaries = snapshot.layout.filing
    for folder in filter(lambda name: sizes[name].small_files, sizes):
        folders_by_range[
            storage_boundaries.number_of(snapshot.layout.start_of(folder))
        ].append(folder)
    for range_number, folders in folders_by_range.items():
        if (size := _total_size(sizes, folders)).small_files > 1:
            yield _CompactionGroup(
                range_number,
                folders,
                min(size.files - 1, _target_file_count(size, small_bytes)),
            )


def _plan_sorted_merges(
    range_number: int,
    overlap_groups: list[OverlapGroup],
    sizes: Mapping[str, _Size],
    small_bytes: int,
) -> Iterator[_CompactionGroup]:
    """Plan merges of unsorted overlap groups and, if several small files would remain, of adjacent groups too."""

    def count_remaining_small_files(group: OverlapGroup) -> int:
        size = _total_size(sizes, group.folders)
        return size.small_files if group.is_ordered else size.length < small_bytes

    is_fragmented = sum(map(count_remaining_small_files, overlap_groups)) > 1
    merged_groups = []
    for group in overlap_groups:
        if (
            is_fragmented
            and merged_groups
            and _total_size(sizes, merged_groups[-1].folders).length < small_bytes
        ):
            merged_groups[-1] = OverlapGroup(
                merged_groups[-1].folders + group.folders,
                merged_groups[-1].is_ordered and group.is_ordered,
            )
        else:
            merged_groups.append(group)
    for folders, is_ordered in merged_groups:
        size = _total_size(sizes, folders)
        if not is_ordered:
            yield _CompactionGroup(
                range_number,
                folders,
                _target_file_count(size, small_bytes),
                len(merged_groups) > 1,
            )
        elif is_fragmented and size.small_files and size.files > 1:
            yield _CompactionGroup(
                range_number,
                folders,
                min(size.files - 1, _target_file_count(size, small_bytes)),
                len(merged_groups) > 1,
            )


def _plan_compaction_jobs(
    change: Change, table: str, groups: list[_CompactionGroup]
) -> Iterator[tuple[list[str], WriteDistribution]]:
    """Batch groups from different ranges into one write. A clustered group with several outputs needs its own sort."""
    order = change.table(table).order
    groups_by_range = defaultdict(list)
    for group in groups:
        if order and group.files > 1:
            yield group.folders, Clustered(
                order,
                lambda rows, keys, num_files=group.files: rows.repartitionByRange(
                    num_files, *keys
                ),
            )
        else:
            groups_by_range[group.number].append(group)
    for padded_batch in zip_longest(*groups_by_range.values()):
        batch = list(filter(None, padded_batch))
        distribute = _repartition_into_files(
            {group.number: group.files for group in batch}, change.base.layout.filing
        )
        folders = [folder for group in batch for folder in group.folders]
        yield folders, (
            Clustered(order, lambda rows, keys, distribute=distribute: distribute(rows))
            if order
            else distribute
        )


def _repartition_into_files(
    target_file_counts: dict[int, int], storage_boundaries: Boundaries
) -> WriteDistribution:
    """Return a distribution that spreads each range's rows evenly over at most its target number of files."""

    def distribute(rows: DataFrame) -> DataFrame:
        range_number = storage_boundaries.route(RANGE_START)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        file_offsets = dict(
            zip(target_file_counts, accumulate(target_file_counts.values(), initial=0))
        )
        salt = F.pmod(
            row_salt(rows),
            F.greatest(
                storage_boundaries.count_of(target_file_counts, range_number), F.lit(1)
            ),
        )
        file_index = storage_boundaries.count_of(file_offsets, range_number) + salt
        # Multi-file ranges get one task per file; single-file ranges share tasks.
        num_tasks = sum(
            num_files for num_files in target_file_counts.values() if num_files > 1
        ) + min(len(target_file_counts), parallelism)
        return rows.withColumn(
            "_task", (file_index % num_tasks).cast("int")
        ).repartitionById(num_tasks, "_task")

    return distribute
