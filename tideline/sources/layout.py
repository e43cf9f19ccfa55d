"""Metadata for a table family: its partition boundaries and each table's schema and folders.

Rows are stored as plain partitioned Parquet in ``data/write_id=<id>/range_start=<lower bound>/``. A folder
belongs to the partition that contains its ``range_start``, so renumbering, merging and switching
partitions are metadata-only operations that rewrite no data files.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tideline.errors import InvalidSetup, SchemaMismatch
from tideline.functions.boundaries import PARTITION, Boundaries, Boundary
from tideline.functions.names import is_staging_name, quoted, staging_name

# Metadata columns that identify where a row is stored or will be written. No table may use these names.
WRITE_ID = "write_id"
RANGE_START = "range_start"
LOAD_LABEL = "load_label"
FILE = "_file"
ROW_INDEX = "_row_index"
RESERVED_COLUMNS = {WRITE_ID, RANGE_START, LOAD_LABEL, FILE, ROW_INDEX, PARTITION}

# Spark's placeholder for a null partition value. Here it marks the first partition, which has no lower bound.
UNBOUNDED_RANGE_START = "__HIVE_DEFAULT_PARTITION__"

# Column metadata keys: the default Spark reads when a file lacks the column, and the types it was widened from.
EXISTS_DEFAULT = "EXISTS_DEFAULT"
PREVIOUS_TYPES = "earlier_types"


class SortKey(NamedTuple):
    """One column of a clustered sort order. Nulls sort as the smallest value."""

    column: str
    descending: bool = False

    def ordering(self) -> Column:
        return (F.desc if self.descending else F.asc)(quoted(self.column))


@dataclass(frozen=True)
class Table:
    """A stored table. Without a partition ``key`` it is an unpartitioned side table, such as a quarantine table.

    Every write sorts its rows by the clustered ``order`` and compresses them with ``codec``, if these are set.
    Every change must satisfy ``unique_key``. With ``ignore_duplicates``, loads drop duplicate rows instead of
    failing and, for each new key, keep the first row when ordered by the ``first_by`` columns.
    """

    name: str
    schema: StructType
    key: str | None = None
    folders: tuple[str, ...] = ()
    order: tuple[SortKey, ...] = ()
    codec: str | None = None
    unique_key: tuple[str, ...] = ()
    ignore_duplicates: bool = False
    first_by: tuple[str, ...] = ()

    @property
    def clustering_tag(self) -> str:
        """The tag in the ID of each write that is sorted across its files in this order and uses this codec."""
        return f"sorted{zlib.crc32(json.dumps([self.order, self.codec]).encode()):08x}"

    @property
    def is_member(self) -> bool:
        """Whether the table expires with its family. Side and staging tables do not."""
        return self.key is not None and not is_staging_name(self.name)

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> "Table":
        parsed = {
            "schema": StructType.fromJson(data["schema"]),
            "folders": tuple(data["folders"]),
            "order": tuple(SortKey(*sort_key) for sort_key in data.get("order", ())),
            "unique_key": tuple(data.get("unique_key", ())),
            "first_by": tuple(data.get("first_by", ())),
        }
        return cls(**data | parsed)

    def check_storable(self, boundaries: Boundaries) -> None:
        """Validate the keys against the schema, the boundaries and each other, and reject reserved column names."""
        referenced_columns = {
            *self.unique_key,
            *self.first_by,
            *(sort_key.column for sort_key in self.order),
        }
        if missing_columns := referenced_columns.difference(self.schema.names):
            raise InvalidSetup(f"{self.name} has no columns {sorted(missing_columns)}")
        if self.unique_key and self.key is not None and self.key not in self.unique_key:
            raise InvalidSetup(
                f"a unique key of {self.name} must include {self.key}, by which it is partitioned"
            )
        if reserved_names := RESERVED_COLUMNS.intersection(
            name.lower() for name in self.schema.names
        ):
            raise InvalidSetup(
                f"{self.name} uses reserved column names: {sorted(reserved_names)}"
            )
        if self.key is not None:
            boundaries.check_key(self.schema, self.key)

    def has_structure(self, other: StructType) -> bool:
        """Return whether ``other`` has the same column names, order and types."""
        return other.simpleString() == self.schema.simpleString()

    def has_had_structure(self, other: StructType) -> bool:
        """Return whether the current schema matches ``other`` or evolved from it by adding and widening columns."""

        def is_compatible(old_field: StructField, new_field: StructField) -> bool:
            allowed_types = [
                *new_field.metadata.get(PREVIOUS_TYPES, []),
                new_field.dataType.simpleString(),
            ]
            return (
                old_field.name == new_field.name
                and old_field.dataType.simpleString() in allowed_types
            )

        were_added = (
            EXISTS_DEFAULT in column.metadata
            for column in self.schema.fields[len(other) :]
        )
        return (
            len(other) <= len(self.schema)
            and all(map(is_compatible, other, self.schema))
            and all(were_added)
        )

    def check_structure(self, other: StructType, source_name: str) -> None:
        if not self.has_structure(other):
            raise SchemaMismatch(
                f"{source_name} has {other.simpleString()}, "
                f"but {self.name} has {self.schema.simpleString()}"
            )


@dataclass(frozen=True)
class Layout:
    """One version of a family's metadata.

    ``marks`` are checkpoints that jobs commit atomically with their rows, for example to record a completed load.
    ``released`` lists folders that are no longer referenced but were not deleted, because the run that
    removed them from the layout had not written them.
    """

    version: int
    boundaries: Boundaries
    tables: dict[str, Table]
    marks: dict[str, Any] = field(default_factory=dict)
    released: tuple[str, ...] = ()
    announced: frozenset[Boundary] = frozenset()

    @property
    def filing(self) -> Boundaries:
        """The boundaries used to route new rows: the current ones plus those ``announced`` by a split in progress."""
        return self.boundaries.changed(add=self.announced)

    @property
    def members(self) -> list[str]:
        return sorted(name for name, table in self.tables.items() if table.is_member)

    @property
    def partitioned(self) -> list[str]:
        """The names of the member tables and their staging tables."""
        return sorted(
            name for name, table in self.tables.items() if table.key is not None
        )

    @property
    def live_folders(self) -> set[str]:
        return {folder for table in self.tables.values() for folder in table.folders}

    def table(self, name: str) -> Table:
        if name not in self.tables:
            raise InvalidSetup(f"the family has no table {name!r}")
        return self.tables[name]

    def with_staging(self, table: str) -> list[str]:
        """Return the names of the table and of its staging table, if it has one."""
        return [table, *self.tables.keys() & {staging_name(table)}]

    def start_of(self, folder: str) -> Boundary | None:
        text = unquote(folder.rpartition("=")[2])
        return (
            None
            if text == UNBOUNDED_RANGE_START
            else _parse_boundary(text, self.boundaries.is_integer)
        )

    def partition_of(self, folder: str) -> int:
        return self.boundaries.number_of(self.start_of(folder))

    def partitions(self, table: str) -> dict[int, list[str]]:
        """Return the folders of each non-empty partition, keyed by partition number."""
        folders_by_partition = defaultdict(list)
        for folder in self.table(table).folders:
            folders_by_partition[self.partition_of(folder)].append(folder)
        return dict(folders_by_partition)

    def reloaded(self, table: str) -> list[int]:
        """Return the partitions that contain rows from more than one write."""
        return [
            number
            for number, folders in self.partitions(table).items()
            if len({*map(series_of, folders)}) > 1
        ]

    def folders(self, table: str, partitions: Iterable[int] | None = None) -> list[str]:
        """Return the folders of the given partitions, by default those of the whole table."""
        if partitions is None:
            return list(self.table(table).folders)
        folders_by_partition = self.partitions(table)
        return [
            folder
            for number in sorted(set(partitions))
            for folder in folders_by_partition.get(number, [])
        ]

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.version,
                "integer_key": self.boundaries.is_integer,
                "boundaries": [str(value) for value in self.boundaries.values],
                "tables": [table.to_json() for table in self.tables.values()],
                "marks": self.marks,
                "released": self.released,
                "announced": sorted(map(str, self.announced)),
            }
        )

    @classmethod
    def from_json(cls, text: str | bytes) -> "Layout":
        data = json.loads(text)
        is_integer = data["integer_key"]
        return cls(
            data["version"],
            Boundaries(
                [_parse_boundary(value, is_integer) for value in data["boundaries"]],
                is_integer,
            ),
            {
                table_data["name"]: Table.from_json(table_data)
                for table_data in data["tables"]
            },
            data["marks"],
            tuple(data["released"]),
            frozenset(
                _parse_boundary(value, is_integer) for value in data["announced"]
            ),
        )


def write_folder_of(folder: str) -> str:
    """Return the parent ``write_id=<id>`` folder of a partition folder."""
    return folder.partition("/")[0]


def write_id_of(folder: str) -> str:
    return write_folder_of(folder).partition("=")[2]


def series_of(folder: str) -> str:
    """Return the ID prefix shared by all folders of one write, even if each of its files has its own write ID."""
    return write_id_of(folder).partition(".")[0]


def _parse_boundary(text: str, is_integer: bool) -> Boundary:
    return int(text) if is_integer else datetime.fromisoformat(text)
