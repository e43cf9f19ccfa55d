"""Access to the retention policy and catalog tables that describe every database."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tideline.errors import InvalidSetup
from tideline.functions.boundaries import Boundaries
from tideline.functions.names import STAGING_SUFFIX
from tideline.functions.time_keys import (
    DECLARED_KEY_CLASSES,
    KeyClass,
    decode_key,
    key_to_time,
)
from tideline.sources.tables import read_table

PAGES_PER_MB = 128

# Databases and partition functions are identified by case-insensitive name.
FUNCTION_KEY_COLUMNS = ["db_name", "function_name"]


def lowercase_name_columns(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that lowercases ``columns``, by default the database and function names."""
    return {column: F.lower(column) for column in columns or FUNCTION_KEY_COLUMNS}


class Catalog:
    """The catalog tables, lazily loaded by name, and the views derived from them."""

    def __init__(self, table_loader: Callable[[str], DataFrame]):
        self._load = cache(table_loader)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Catalog":
        return cls(lambda name: read_table(spark, folder, name))

    @property
    def policies(self) -> DataFrame:
        return self._load("retention_policies")

    @property
    def functions(self) -> DataFrame:
        return self._load("partition_functions")

    @property
    def tables(self) -> DataFrame:
        return self._load("catalog_tables")

    @property
    def columns(self) -> DataFrame:
        return self._load("catalog_columns")

    @property
    def files(self) -> DataFrame:
        return self._load("data_files")

    @property
    def slots(self) -> DataFrame:
        """One row per function and partition, with its upper ``boundary``, if any, as a timestamp."""
        boundary = F.coalesce("boundary_time", decode_key("boundary_int"))
        return self._load("partition_slots").withColumn("boundary", boundary)

    @property
    def members(self) -> DataFrame:
        """The tables subject to their partition function's retention, excluding system and staging tables."""
        is_staging = F.lower("table_name").endswith(STAGING_SUFFIX.lower())
        return self.tables.filter(
            F.expr("function_id IS NOT NULL AND NOT is_system") & ~is_staging
        )

    @property
    def sizes(self) -> DataFrame:
        return self._load("partition_sizes")

    @property
    def base_sizes(self) -> DataFrame:
        """Size statistics for each table's heap or clustered index, excluding secondary indexes."""
        return self.sizes.filter("index_no IN (0, 1)")

    def function(self, db_name: str, function_name: str) -> Row:
        """Return the catalog row for a partition function. Raises InvalidSetup if it is unknown."""
        function_row = self.functions.filter(
            (F.lower("db_name") == db_name.lower())
            & (F.lower("function_name") == function_name.lower())
        ).first()
        if function_row is None:
            raise InvalidSetup(
                f"unknown function {function_name!r} in database {db_name!r}"
            )
        return function_row

    def boundaries(self, db_name: str, function_name: str) -> Boundaries:
        """Collect a function's boundaries to the driver: one value per partition, regardless of table size."""
        function = self.function(db_name, function_name)
        return self.boundaries_of(function.function_id, function.key_type)

    def boundaries_of(self, function_id: int, key_type: str) -> Boundaries:
        slots_df = self._load("partition_slots").filter(
            F.col("function_id") == function_id
        )
        is_time = _is_time_type(key_type)
        boundary_rows = slots_df.select("boundary_time", "boundary_int").collect()
        if is_time:
            return Boundaries(
                filter(
                    None,
                    (timestamp or key_to_time(key) for timestamp, key in boundary_rows),
                )
            )
        return Boundaries(
            (key for _, key in boundary_rows if key is not None), is_integer=True
        )

    def boundary_table(self, db_name: str, function_name: str) -> DataFrame:
        """Return a function's boundaries, without collecting them, in a timestamp or integer ``boundary`` column."""
        function = self.function(db_name, function_name)
        column = F.col(
            "boundary" if _is_time_type(function.key_type) else "boundary_int"
        )
        return self.slots.filter(F.col("function_id") == function.function_id).select(
            column.alias("boundary")
        )


def _is_time_type(key_type: str) -> bool:
    if key_type.lower() not in DECLARED_KEY_CLASSES:
        raise InvalidSetup(f"unsupported key type {key_type!r}")
    return DECLARED_KEY_CLASSES[key_type.lower()] is KeyClass.TIME
