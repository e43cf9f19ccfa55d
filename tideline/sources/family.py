"""A table family: stored tables that share partition boundaries and expire together."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tideline.errors import InvalidSetup
from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.session import create_small_df
from tideline.sources.folders import open_folder
from tideline.sources.layout import (
    FILE,
    RANGE_START,
    ROW_INDEX,
    WRITE_ID,
    Layout,
    Table,
    write_folder_of,
    write_id_of,
)
from tideline.sources.listing import FILE_LISTING_SCHEMA, FileListing
from tideline.sources.tables import KeyedTable

MAX_RETAINED_VERSIONS = 100


class Family:
    """The table family stored at ``path``. Read it through a snapshot and write to it with ``changing``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.data = open_folder(spark, f"{path}/data")
        self._versions = open_folder(spark, f"{path}/layout")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        boundaries: Boundaries,
        tables: Iterable[Table],
    ) -> "Family":
        """Create a family with the given boundaries and empty tables. Idempotent until data is written."""
        layout = Layout(1, boundaries, {table.name: table for table in tables})
        for table in layout.tables.values():
            table.check_storable(boundaries)
        family = cls(spark, path)
        if not family.exists():
            family._try_publish(layout)
        if family.layout() != layout:
            raise InvalidSetup(f"there already is a family at {path}")
        return family

    def exists(self) -> bool:
        return bool(self._version_names())

    def layout(self) -> Layout:
        versions = self._version_names()
        if not versions:
            raise InvalidSetup(f"unknown function: no family is stored at {self.path}")
        return Layout.from_json(self._versions.read(versions[-1]))

    def snapshot(self) -> "Snapshot":
        return Snapshot(self, self.layout())

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest snapshot."""
        return self.snapshot().placed(table).drop(PARTITION)

    def commit(
        self, update_layout: Callable[[Layout], Layout]
    ) -> tuple[Layout, Layout]:
        """Apply ``update_layout`` to the latest layout, commit it, and return the layouts before and after.

        Each version file can be created only once, so when two jobs race, one of them reapplies its update.
        """
        while True:
            before = self.layout()
            after = replace(update_layout(before), version=before.version + 1)
            if self._try_publish(after):
                self._versions.discard(
                    _version_file_name(after.version - MAX_RETAINED_VERSIONS)
                )
                return before, after

    @cached_property
    def listing(self) -> FileListing:
        return FileListing(self.spark, self.data.uri)

    def unused_bytes(self) -> dict[str, int]:
        """Return the size in bytes of each stored folder that no table references, using a single file listing."""
        files_df = self.listing.files()
        live_folders_df = create_small_df(
            self.spark, zip(self.layout().live_folders), "folder string"
        )
        return dict(
            files_df.join(live_folders_df, "folder", "left_anti")
            .groupBy("folder")
            .sum("length")
            .collect()
        )

    def released(self) -> dict[str, int]:
        """Return the size in bytes of each released folder: no longer referenced, but not yet deleted by its owner."""
        pending_deletion = set(self.layout().released)
        unused_sizes = self.unused_bytes() if pending_deletion else {}
        return {
            self.data.uri_of(folder): size
            for folder, size in unused_sizes.items()
            if folder in pending_deletion
        }

    def reclaim(self) -> list[str]:
        """Stop tracking released folders that have been deleted, and return the URIs of those that remain."""
        released = self.layout().released
        deleted = {folder for folder in released if not self.data.exists(folder)}
        if deleted:
            self.commit(
                lambda latest: replace(
                    latest, released=tuple(sorted({*latest.released} - deleted))
                )
            )
        return [
            self.data.uri_of(folder) for folder in released if folder not in deleted
        ]

    def leftovers(self) -> list[str]:
        """Return the URIs of uncommitted write folders, which belong to jobs that were killed or are still running."""
        write_folders = self.data.names()
        layout = self.layout()
        tracked = set(map(write_folder_of, [*layout.live_folders, *layout.released]))
        return [self.data.uri_of(name) for name in write_folders if name not in tracked]

    def _version_names(self) -> list[str]:
        return [name for name in self._versions.names() if name.endswith(".json")]

    def _try_publish(self, layout: Layout) -> bool:
        try:
            self._versions.write_new(
                _version_file_name(layout.version), layout.to_json().encode()
            )
        except FileExistsError:
            return False
        return True


@dataclass(frozen=True)
class Snapshot:
    """All tables of a family as of one commit. Reads list and open only the requested folders."""

    family: Family
    layout: Layout

    @property
    def boundaries(self) -> Boundaries:
        return self.layout.boundaries

    def is_intact(self) -> bool:
        """Return whether the latest layout still references every folder in this snapshot."""
        return self.layout.live_folders <= self.family.layout().live_folders

    def placed(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), adding the ``PARTITION`` that each row is stored in."""
        return self.scan(table, self.layout.folders(table, partitions)).drop(
            WRITE_ID, RANGE_START
        )

    def keyed(self, table: str) -> KeyedTable:
        return KeyedTable(table, self.placed(table), self.layout.table(table).key)

    def members(self) -> list[KeyedTable]:
        return [self.keyed(name) for name in self.layout.members]

    def scan(
        self, table: str, folders: list[str], positions: bool = False
    ) -> DataFrame:
        """Read the given folders, adding the ``WRITE_ID``, ``RANGE_START`` and ``PARTITION`` columns.

        If ``positions`` is true, also add each row's ``FILE`` and ``ROW_INDEX``.
        """
        metadata_columns = {PARTITION: self.boundaries.route(RANGE_START)}
        if positions:
            metadata_columns[FILE] = F.expr(
                "_metadata.file_path" if folders else "string(NULL)"
            )
            metadata_columns[ROW_INDEX] = F.expr(
                "_metadata.row_index" if folders else "bigint(NULL)"
            )
        return self._load(
            "parquet", self.layout.table(table).schema, folders
        ).withColumns(metadata_columns)

    def files(self, folders: list[str]) -> DataFrame:
        """List the ``path`` and ``length`` of every data file in the given folders, without opening any."""
        files_df = self._load(
            "binaryFile", StructType.fromDDL(FILE_LISTING_SCHEMA), folders
        ).drop("content")
        # Coalesce, or Spark would plan as many tasks as it needs to read the file contents.
        num_tasks = self.family.spark.sparkContext.defaultParallelism
        return files_df.coalesce(num_tasks).withColumn(
            PARTITION, self.boundaries.route(RANGE_START)
        )

    def per_folder(
        self, df: DataFrame, folders: list[str], *measures: Column
    ) -> dict[str, tuple]:
        """Aggregate a ``scan`` or ``files`` result by folder. Folders without rows are omitted."""
        folder_by_key = {
            (write_id_of(folder), self.layout.start_of(folder)): folder
            for folder in folders
        }
        aggregates = (
            df.groupBy(WRITE_ID, RANGE_START).agg(*measures).collect()
            if folders
            else []
        )
        return {folder_by_key[row[:2]]: row[2:] for row in aggregates}

    def _load(
        self, file_format: str, schema: StructType, folders: list[str]
    ) -> DataFrame:
        spark = self.family.spark
        data_folder = self.family.data
        read_schema = StructType(
            [
                *schema,
                StructField(WRITE_ID, StringType()),
                StructField(RANGE_START, self.boundaries.data_type),
            ]
        )
        if not folders:
            return create_small_df(spark, [], read_schema.toNullable())
        return spark.read.load(
            list(map(data_folder.uri_of, folders)),
            file_format,
            read_schema,
            basePath=data_folder.uri,
        )


def _version_file_name(version: int) -> str:
    return f"{version:010}.json"
