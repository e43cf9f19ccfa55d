"""Build a warehouse catalog by reading the layouts and files of all families together with Spark.

This lets fleet plans and reports run on stored families the same way as on a catalog exported from
a database server. IDs are hashes of names, so they are stable across reads.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.groups import skew_safe_join, with_window_measures, sum_before
from tideline.sources.catalog import PAGES_PER_MB, Catalog
from tideline.sources.listing import FileListing
from tideline.sources.scratch import materialize
from tideline.sources.warehouse import Warehouse

PAGE_BYTES = 2**20 // PAGES_PER_MB

LAYOUT_SCHEMA = """
    version bigint, integer_key boolean, boundaries array<string>, released array<string>,
    tables array<struct<name: string, key: string, folders: array<string>>>"""

RELATIVE_PATH_SQL = "concat(family_path, '/data/', folder)"


def build_warehouse_catalog(warehouse: Warehouse, policies: DataFrame) -> Catalog:
    """Build a catalog of ``policies`` and the warehouse's functions, slots, tables and sizes. It has no file groups."""
    return Inventory(warehouse, policies).catalog


class Inventory:
    """Exposes catalog tables by name, along with the underlying folders as paths relative to the families root."""

    def __init__(self, warehouse: Warehouse, policies: DataFrame):
        self._spark = warehouse.spark
        self._root = warehouse.families_path
        self.retention_policies = policies
        self.catalog = Catalog(lambda name: getattr(self, name))
        self.listing = FileListing(self._spark, self._root, "*/*/data")

    @cached_property
    def _layouts(self) -> DataFrame:
        """Each family's latest layout, materialized so that all catalog tables share one snapshot.

        Versions are ordered by file name.
        """
        layout_listing = FileListing(self._spark, self._root, "*/*/layout")
        raw_layouts = layout_listing.texts(
            layout_listing.files().groupBy("folder").agg(F.max("name")).drop("folder")
        )
        family = F.slice(F.split("name", "/"), 1, 2)
        parsed_layouts = raw_layouts.select(
            family.alias("family"),
            F.from_json("text", LAYOUT_SCHEMA, {"mode": "FAILFAST"}).alias("layout"),
        )
        layouts = parsed_layouts.selectExpr(
            "xxhash64(family) AS function_id",
            "url_decode(family[0]) AS db_name",
            "url_decode(family[1]) AS function_name",
            "array_join(family, '/') AS family_path",
            "layout.*",
        )
        return materialize(layouts, "layouts")

    @cached_property
    def partition_functions(self) -> DataFrame:
        key_type_sql = "IF(integer_key, 'bigint', 'datetime2') AS key_type"
        return self._layouts.selectExpr(
            "function_id", "db_name", "function_name", key_type_sql
        )

    @cached_property
    def partition_slots(self) -> DataFrame:
        return self._layouts.selectExpr(
            "*", "posexplode(array_append(boundaries, string(NULL)))"
        ).selectExpr(
            "function_id",
            "pos + 1 AS partition_number",
            *_typed_boundary_exprs("col"),
            "bigint(NULL) AS file_group_id",
        )

    @cached_property
    def catalog_tables(self) -> DataFrame:
        return self._layouts.selectExpr("*", "inline(tables)").selectExpr(
            "xxhash64(function_id, name) AS table_id",
            "db_name",
            "function_name AS schema_name",
            "name AS table_name",
            "IF(key IS NULL, NULL, function_id) AS function_id",
            "key AS key_column",
            "false AS is_system",
            "integer_key",
            "family_path",
            "folders",
        )

    @cached_property
    def live_folders(self) -> DataFrame:
        """Each ``folder`` a table references, with its lower bound. ``function_id`` is null if unpartitioned."""
        return (
            self.catalog_tables.selectExpr("*", "explode(folders) AS folder")
            .withColumn("folder", F.expr(RELATIVE_PATH_SQL))
            .selectExpr(
                "function_id",
                "table_id",
                "table_name",
                "folder",
                *_typed_boundary_exprs("substring_index(folder, '=', -1)"),
            )
        )

    @cached_property
    def placed_folders(self) -> DataFrame:
        """The ``live_folders`` of partitioned tables, with their ``partition_number``."""
        return self._numbered(self.live_folders.filter("function_id IS NOT NULL"))

    @cached_property
    def released_folders(self) -> DataFrame:
        return self._layouts.selectExpr("*", "explode(released) AS folder").selectExpr(
            f"{RELATIVE_PATH_SQL} AS folder"
        )

    @cached_property
    def partition_sizes(self) -> DataFrame:
        files = self.listing.footers(
            self.live_folders.filter("function_id IS NOT NULL").select("folder")
        )
        return (
            skew_safe_join(materialize(files, "files"), self.placed_folders, ["folder"])
            .groupBy("table_id", "partition_number")
            .agg(
                F.expr("0 AS index_no"),
                F.expr("sum(row_count) AS row_total"),
                F.expr(f"ceil(sum(length) / {PAGE_BYTES}) AS in_row_pages"),
                F.expr("0L AS lob_pages"),
            )
        )

    def _numbered(self, folders: DataFrame) -> DataFrame:
        """Add ``partition_number``: one plus the number of boundaries at or below the folder's lower bound."""
        boundary_columns = ["boundary_time", "boundary_int"]
        boundaries = self.partition_slots.dropna("all", subset=boundary_columns).select(
            "function_id", *boundary_columns
        )
        # Boundary rows have a null table_id, so they sort before the folders that start at that boundary.
        combined = with_window_measures(
            folders.unionByName(boundaries, allowMissingColumns=True),
            ["function_id"],
            [*boundary_columns, "table_id"],
            F.struct(
                F.trunc("boundary_time", "month"),
                F.floor(F.col("boundary_int") / 10_000),
            ),
            passed=sum_before(F.expr("int(table_id IS NULL)")),
        )
        return combined.filter("table_id IS NOT NULL").withColumn(
            "partition_number", F.expr("int(passed + 1)")
        )


def _typed_boundary_exprs(boundary_sql: str) -> list[str]:
    return [
        f"IF(integer_key, NULL, try_cast(url_decode({boundary_sql}) AS timestamp_ntz)) AS boundary_time",
        f"IF(integer_key, try_cast({boundary_sql} AS bigint), NULL) AS boundary_int",
    ]
