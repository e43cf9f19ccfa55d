"""Hive-style partitioned tables that other jobs read and write independently of this library.

Each table has one ``<key>=<value>`` folder per partition and is addressed either by path or by its name in the SQL
catalog. A partition is identified by its value, with None representing null. As in the rest of the library, only
folders written by this process are ever deleted.
"""

import contextlib
import json
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import datetime
from functools import cached_property
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tideline.errors import InvalidSetup
from tideline.functions.boundaries import Boundaries, Boundary
from tideline.functions.names import is_staging_name, quoted
from tideline.functions.time_keys import KeyClass
from tideline.sources.folders import Folder, open_folder
from tideline.sources.layout import UNBOUNDED_RANGE_START

# Table property that holds the name of a registered table's partition function.
FUNCTION_PROPERTY = "tideline.function"

# Folder that stores an adopted table's boundaries. Readers skip names that start with an underscore.
SIDECAR_FOLDER = "_tideline"

# Format of partition values in folder names, for each supported key type.
KEY_TYPE_PATTERNS = {
    r"\d{4}-\d\d-\d\d": DateType(),
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?": TimestampNTZType(),
    r"-?\d{1,18}": LongType(),
}

# A partition as listed by the SQL catalog: one value per partition column, formatted as in folder names.
PartitionValues = tuple[str, ...]


class PlainTable(ABC):
    """A table in ``folder`` whose first partition column is ``key``. Unsupported key types are rejected."""

    def __init__(
        self, spark: SparkSession, name: str, key: StructField, folder: Folder
    ):
        self.spark = spark
        self.name = name
        self.key = key
        self._folder = folder
        self.is_integer = KeyClass.of(key.dataType) is not KeyClass.TIME

    def boundaries(self) -> Boundaries:
        """Return a boundary for every non-null partition value, even outliers, so that no folder spans a boundary."""
        return Boundaries(self.partitions() - {None}, self.is_integer)

    @abstractmethod
    def partitions(self) -> set[Boundary | None]: ...

    @abstractmethod
    def levels(self) -> list[str]:
        """Return the partition column names, starting with the key."""

    @abstractmethod
    def structure(self) -> StructType:
        """Return the table's current schema, as far as it can be determined."""

    @abstractmethod
    def rows(self, values: Collection[Boundary | None]) -> DataFrame:
        """Read the given partitions without listing any others. At least one is required."""

    @abstractmethod
    def location(self, value: Boundary | None) -> tuple[Folder, str]:
        """Return the parent folder and the folder name of a partition."""

    @abstractmethod
    def can_purge(self, value: Boundary | None) -> bool:
        """Return whether the partition can be dropped without deleting files written by other processes."""

    @abstractmethod
    def purge(self, values: Collection[Boundary | None]) -> None: ...

    @abstractmethod
    def record(
        self, boundaries: Boundaries, new_boundaries: Sequence[Boundary]
    ) -> None:
        """Persist the family's boundaries for the next run. ``new_boundaries`` is the subset that was just added."""

    @abstractmethod
    def announce(self, drafts: Collection[str]) -> None:
        """Make the folders at the drafts' target paths visible to readers."""

    def is_among(self, values: Collection[Boundary | None]) -> Column:
        """Build a predicate that selects the given partitions and allows partition pruning."""
        key = quoted(self.key.name)
        literals = [
            _sql_string_literal(self._spelling(value))
            for value in values
            if value is not None
        ]
        return F.expr(
            f"{key} IN ({', '.join(literals) or 'NULL'}) OR ({None in values} AND {key} IS NULL)"
        )

    @contextlib.contextmanager
    def drafts_of(
        self, df: DataFrame
    ) -> Iterator[tuple[dict[Boundary | None, str], DataFrame]]:
        """Write ``df`` to a hidden folder, then yield each partition's draft path and the rows read back.

        Unpublished drafts are deleted when the context exits.
        """
        draft_root = self._folder.claim(".draft-")
        try:
            self._folder.write_rows(df, draft_root, self.levels())
            drafts = self._folder.claim_children(draft_root, f"{self.key.name}=")
            written_df = self._read(
                drafts or [draft_root], df.schema, self._folder.uri_of(draft_root)
            )
            yield {
                self._parse(unquote(draft.partition("=")[2])): draft for draft in drafts
            }, written_df
        finally:
            self._folder.discard(draft_root)

    def is_blocked(self, draft: str) -> bool:
        """Return whether the draft's target path already exists, as either a live or a dropped partition."""
        return self._folder.exists(_get_target_path(draft))

    def rows_blocking(self, drafts: Collection[str], schema: StructType) -> DataFrame:
        return self._read(map(_get_target_path, drafts), schema, self._folder.uri)

    def publish(self, draft: str) -> None:
        """Move a verified draft to its target partition folder, which must not exist."""
        self._folder.publish(draft, _get_target_path(draft))

    def _read(
        self, folders: Iterable[str], schema: StructType, base_path: str
    ) -> DataFrame:
        df = self.spark.read.load(
            list(map(self._folder.uri_of, folders)),
            "parquet",
            schema,
            basePath=base_path,
        )
        return df.select(*map(quoted, schema.names))

    def _spelling(self, value: Boundary) -> str:
        return str(value.date() if isinstance(self.key.dataType, DateType) else value)

    def _parse(self, raw_value: str) -> Boundary | None:
        if raw_value == UNBOUNDED_RANGE_START:
            return None
        return int(raw_value) if self.is_integer else datetime.fromisoformat(raw_value)


class AdoptedTable(PlainTable):
    """A Parquet table at ``path``, discovered from its folders alone. Subpartitions are managed with their parent."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self._folder = open_folder(spark, path)
        self._side = open_folder(spark, f"{path}/{SIDECAR_FOLDER}")
        entries = [unquote(entry).partition("=") for entry in self._entries()]
        keys = {key for key, _, _ in entries}
        if (
            not self._folder.exists(".")
            or len(keys) > 1
            or not all(raw_value for _, _, raw_value in entries)
        ):
            raise InvalidSetup(
                f"{path} does not hold just folders <key>=<value> of one key"
            )
        key_type = _infer_key_type(
            {raw_value for _, _, raw_value in entries} - {UNBOUNDED_RANGE_START}
        )
        name = name or self._folder.uri.rpartition("/")[2]
        super().__init__(
            spark, name, StructField(min(keys, default="key"), key_type), self._folder
        )
        if len(self._folders()) < len(entries):
            raise InvalidSetup(f"{path} spells one value of its key in several ways")

    def boundaries(self) -> Boundaries:
        """Also include the boundaries recorded by the last run, whose partitions may still be empty."""
        recorded = [
            json.loads(self._side.read(version)) for version in self._versions()[-1:]
        ]
        return (
            super()
            .boundaries()
            .changed(
                add=(self._parse(value) for values in recorded for value in values)
            )
        )

    def partitions(self) -> set[Boundary | None]:
        return set(self._folders())

    def rows(self, values: Collection[Boundary | None]) -> DataFrame:
        paths = [
            self._folder.uri_of(name)
            for value, name in self._folders().items()
            if value in values
        ]
        merged_schema = self.spark.read.load(
            paths, "parquet", mergeSchema=True, basePath=self._folder.uri
        ).schema
        fields = [field for field in merged_schema if field.name != self.key.name]
        return self.spark.read.load(
            paths, "parquet", StructType([*fields, self.key]), basePath=self._folder.uri
        )

    def location(self, value: Boundary | None) -> tuple[Folder, str]:
        return self._folder, self._names[value]

    def can_purge(self, value: Boundary | None) -> bool:
        return self._folder.is_own(self._names[value])

    def purge(self, values: Collection[Boundary | None]) -> None:
        for value in values:
            self._folder.discard(self._names[value])

    def record(
        self, boundaries: Boundaries, new_boundaries: Sequence[Boundary]
    ) -> None:
        versions = self._versions()
        content = json.dumps(list(map(str, boundaries.values))).encode()
        if not versions or self._side.read(versions[-1]) != content:
            self._side.write_new(
                f"{int(versions[-1][:-5]) + 1 if versions else 1:010}.json", content
            )
            for version in versions:
                self._side.discard(version)

    def announce(self, drafts: Collection[str]) -> None:
        """Do nothing, since readers discover partitions by listing the folders."""

    def levels(self) -> list[str]:
        partition_cols, folder = [], "."
        while subfolder := next(
            (name for name in self._entries(folder) if "=" in name), None
        ):
            partition_cols.append(unquote(subfolder.partition("=")[0]))
            folder = f"{folder}/{subfolder}"
        return partition_cols or [self.key.name]

    def structure(self) -> StructType:
        latest_partitions = sorted(self.partitions() - {None})[-1:] or self.partitions()
        return (
            self.rows(latest_partitions).schema if latest_partitions else StructType()
        )

    def _entries(self, folder: str = ".") -> list[str]:
        return [
            name
            for name in self._folder.names(folder)
            if not re.fullmatch(r"\..*|_[^=]*", name)
        ]

    def _folders(self) -> dict[Boundary | None, str]:
        """Refresh the listing and return the folder name for each partition value."""
        self._names = {
            self._parse(unquote(name).partition("=")[2]): name
            for name in self._entries()
        }
        return self._names

    def _versions(self) -> list[str]:
        return [name for name in self._side.names() if name.endswith(".json")]


def _get_target_path(draft: str) -> str:
    return draft.partition("/")[2]


def _infer_key_type(values: Collection[str]) -> DataType:
    candidates = (
        dtype
        for pattern, dtype in KEY_TYPE_PATTERNS.items()
        if all(re.fullmatch(pattern, v) for v in values)
    )
    return next(candidates, StringType())


class RegisteredTable(PlainTable):
    """A file-based table in the session's SQL catalog, with its boundaries stored as catalog partitions.

    With subpartitions, such as region within day, all catalog *entries* that share a key value are treated as one
    partition and must be in one folder. A future partition is added as an entry with null subpartition values.
    """

    def __init__(self, spark: SparkSession, namespace: str, name: str):
        self._sql_name = _qualified_name(namespace, name)
        self._levels = [
            column.name
            for column in spark.catalog.listColumns(self._sql_name)
            if column.isPartition
        ]
        if not self._levels:
            raise InvalidSetup(f"{namespace}.{name} is not partitioned")
        self._details, key = (
            _describe_table(spark, self._sql_name),
            spark.table(self._sql_name).schema[self._levels[0]],
        )
        super().__init__(
            spark, name, key, open_folder(spark, self._details["Location"])
        )
        self._entries, self._locations = {}, {}

    def partitions(self) -> set[Boundary | None]:
        self._entries = {}
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect():
            entry = _parse_partition_values(path)
            self._entries.setdefault(self._parse(entry[0]), []).append(entry)
        return set(self._entries)

    def levels(self) -> list[str]:
        return self._levels

    def structure(self) -> StructType:
        return self.spark.table(self._sql_name).schema

    def rows(self, values: Collection[Boundary | None]) -> DataFrame:
        return self.spark.table(self._sql_name).filter(self.is_among(values))

    def location(self, value: Boundary | None) -> tuple[Folder, str]:
        entries = tuple(self._entries[value])
        if entries not in self._locations:
            if len(paths := set(map(self._partition_path, entries))) > 1:
                raise InvalidSetup(
                    f"partition {value} of {self.name} lies in several folders: {sorted(paths)}"
                )
            parent, _, name = paths.pop().rpartition("/")
            self._locations[entries] = open_folder(self.spark, parent), name
        return self._locations[entries]

    def can_purge(self, value: Boundary | None) -> bool:
        """Return whether the table is external or this process wrote the partition.

        Dropping a partition keeps the files of an external table but deletes those of a managed table.
        """
        return self._is_external or Folder.is_own(*self.location(value))

    def purge(self, values: Collection[Boundary | None]) -> None:
        locations = list(map(self.location, values))
        specs = (
            self._spec(entry) for value in values for entry in self._entries[value]
        )
        self.spark.sql(
            f"ALTER TABLE {self._sql_name} DROP IF EXISTS {', '.join(specs)}"
        )
        for parent, name in locations:
            parent.discard(name)

    def record(
        self, boundaries: Boundaries, new_boundaries: Sequence[Boundary]
    ) -> None:
        self._add(
            [
                (
                    self._spelling(value),
                    *[UNBOUNDED_RANGE_START] * (len(self._levels) - 1),
                )
                for value in new_boundaries
            ]
        )

    def drafts_of(self, df: DataFrame) -> contextlib.AbstractContextManager:
        if (
            "parquet"
            not in f"{self._details.get('Provider')} {self._details.get('Serde Library')}".lower()
        ):
            raise InvalidSetup(
                f"{self.name} is not stored as Parquet, so no files can be written for it"
            )
        return super().drafts_of(df)

    def announce(self, drafts: Collection[str]) -> None:
        paths = list(map(_get_target_path, drafts))
        for _ in self._levels[1:]:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self._folder.names(path)
                if "=" in name
            ]
        self._add(list(map(_parse_partition_values, paths)))

    @cached_property
    def _is_external(self) -> bool:
        purge_enabled = (
            _get_table_properties(self.spark, self._sql_name)
            .get("external.table.purge", "")
            .lower()
            == "true"
        )
        return (
            self.spark.catalog.getTable(self._sql_name).tableType == "EXTERNAL"
            and not purge_enabled
        )

    def _add(self, entries: Sequence[PartitionValues]) -> None:
        if entries:
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {' '.join(map(self._spec, entries))}"
            )

    def _partition_path(self, entry: PartitionValues) -> str:
        """Return the entry's location with the subpartition folders stripped."""
        path = _describe_table(
            self.spark,
            f"{self._sql_name} {self._spec(entry, null=_sql_string_literal(UNBOUNDED_RANGE_START))}",
        )["Location"]
        subpartition_pattern = "".join(
            f"/{re.escape(column)}=[^/]*" for column in self._levels[1:]
        )
        return re.sub(f"{subpartition_pattern}$", "", path, flags=re.IGNORECASE)

    def _spec(self, entry: PartitionValues, null: str = "NULL") -> str:
        literals = (
            null if value == UNBOUNDED_RANGE_START else _sql_string_literal(value)
            for value in entry
        )
        return f"PARTITION ({', '.join(f'{quoted(col)} = {literal}' for col, literal in zip(self._levels, literals))})"


def _parse_partition_values(path: str) -> PartitionValues:
    return tuple(unquote(folder.partition("=")[2]) for folder in path.split("/"))


def _describe_table(spark: SparkSession, target: str) -> dict[str, str]:
    """Return the detailed ``DESCRIBE EXTENDED`` metadata of a table or partition.

    A partition's details are listed before its table's and take precedence.
    """
    rows = spark.sql(f"DESCRIBE EXTENDED {target}").collect()
    details = list(dropwhile(lambda row: not row[0].startswith("# Detailed"), rows))
    return {key: value for key, value, _ in reversed(details)}


def list_registered_members(
    spark: SparkSession, namespace: str, function_name: str
) -> list[RegisteredTable]:
    """List the namespace's non-staging tables whose ``FUNCTION_PROPERTY`` matches ``function_name``, ignoring case."""
    names = [
        table.name
        for table in spark.catalog.listTables(_qualified_name(namespace))
        if not table.isTemporary
    ]
    return [
        RegisteredTable(spark, namespace, name)
        for name in sorted(names)
        if _get_table_properties(spark, _qualified_name(namespace, name))
        .get(FUNCTION_PROPERTY, "")
        .lower()
        == function_name.lower()
        if not is_staging_name(name)
    ]


def _qualified_name(namespace: str, *name: str) -> str:
    return ".".join(map(quoted, [*namespace.split("."), *name]))


def _get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def write_plain_table(
    df: DataFrame,
    key: str,
    parent: str,
    prefix: str,
    subpartition_cols: Sequence[str] = (),
) -> str:
    """Write ``df`` to a new folder in ``parent``, partitioned by ``key`` and ``subpartition_cols``; return its path."""
    folder = open_folder(df.sparkSession, parent)
    name = folder.claim(f"{prefix}-")
    folder.write_rows(df.hint("rebalance", key), name, [key, *subpartition_cols])
    folder.claim_children(name, f"{key}=")
    return folder.uri_of(name)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    key: str,
    function_name: str,
    subpartition_cols: Sequence[str] = (),
) -> None:
    """Register the Parquet table at ``path`` in the SQL catalog, with its partitions and partition function."""
    partition_cols = ", ".join(map(quoted, [key, *subpartition_cols]))
    spark.sql(
        f"CREATE TABLE {_qualified_name(name)} ({schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({partition_cols}) "
        f"LOCATION {_sql_string_literal(path)} TBLPROPERTIES ('{FUNCTION_PROPERTY}' = {_sql_string_literal(function_name)})"
    )
    spark.catalog.recoverPartitions(_qualified_name(name))


def _sql_string_literal(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
