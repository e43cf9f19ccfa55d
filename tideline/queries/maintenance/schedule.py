"""Queries for the scheduled maintenance job and its policy table."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.fleet.inventory import build_warehouse_catalog
from tideline.fleet.preview import preview_all, preview_steps
from tideline.fleet.space import space_by_state, warehouse_folders
from tideline.functions.time_keys import DECLARED_KEY_CLASSES
from tideline.jobs.registry import PolicyRegistry
from tideline.jobs.schedule import maintain_all
from tideline.operators.storing import store_family
from tideline.queries import arcade
from tideline.session import run_in_parallel
from tideline.sources.catalog import Catalog
from tideline.sources.family import Family
from tideline.sources.layout import Table
from tideline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def maintain_all_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the scheduled job's outcome for each policy in every database, using only catalog metadata."""
    outcomes_df, error = preview_all(Catalog.at(spark, sf_dir), arcade.NOW)
    if error is not None:
        logger.warning("a real run would end with: %s", error)
    return outcomes_df


def maintain_all_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the steps that the scheduled job would run across all databases, in execution order."""
    return preview_steps(Catalog.at(spark, sf_dir), arcade.NOW)


def maintain_all_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execute all policies of the arcade database. A failed policy is reported and does not block the others."""
    warehouse = arcade.create_temp_warehouse(spark)
    catalog = Catalog.at(spark, sf_dir)
    _store_arcade(warehouse, catalog, sf_dir)
    policies_df = catalog.policies.filter(F.lower("db_name") == arcade.DATABASE)
    outcomes_df, error = maintain_all(
        policies_df, warehouse, arcade.NOW, dry_run=False, count_live=True
    )
    if error is not None:
        logger.error("%s", error)
    return outcomes_df.drop("expired_mb", "freed_mb", "released_folders", "released_mb")


def stored_catalog_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the arcade families, rebuild their catalog from storage alone, and return row counts per partition."""
    warehouse = arcade.create_temp_warehouse(spark)
    source_catalog = Catalog.at(spark, sf_dir)
    _store_arcade(warehouse, source_catalog, sf_dir)
    warehouse_catalog = build_warehouse_catalog(warehouse, source_catalog.policies)
    return (
        warehouse_catalog.base_sizes.join(warehouse_catalog.members, "table_id")
        .join(warehouse_catalog.slots, ["function_id", "partition_number"])
        .selectExpr(
            "table_name", "partition_number", "boundary", "row_total AS row_count"
        )
    )


def storage_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the arcade families and measure from their files how much of each table its policy retains and purges."""
    warehouse = arcade.create_temp_warehouse(spark)
    catalog = Catalog.at(spark, sf_dir)
    _store_arcade(warehouse, catalog, sf_dir)
    return space_by_state(
        warehouse_folders(warehouse, catalog.policies, arcade.NOW, count_rows=True)
    )


def _store_arcade(warehouse: Warehouse, catalog: Catalog, sf_dir: str) -> None:
    """Store a family for each arcade partition function with a supported key type.

    Only member tables with source data are stored. If none has any, the first member, if any, is created empty.
    """
    spark = warehouse.spark
    table_name_col = F.lower("table_name")
    functions_df = catalog.functions.filter(
        (F.lower("db_name") == arcade.DATABASE)
        & F.lower("key_type").isin(*DECLARED_KEY_CLASSES)
    )
    families_df = (
        functions_df.join(catalog.members, "function_id", "left")
        .groupBy("function_id", "function_name", "key_type")
        .agg(
            F.collect_set(
                F.when(table_name_col.isin(*arcade.PARTITIONING_KEYS), table_name_col)
            ).alias("with_rows"),
            F.min_by("table_name", "table_id").alias("lead"),
        )
    )

    def write_family(family: Row) -> None:
        path = warehouse.family_path(arcade.DATABASE, family.function_name)
        boundaries = catalog.boundaries_of(family.function_id, family.key_type)
        if family.with_rows:
            store_family(
                path,
                boundaries,
                [arcade.keyed(spark, sf_dir, name) for name in family.with_rows],
            )
        else:
            key_only_schema = StructType().add("key", boundaries.data_type)
            members = (
                [Table(family.lead, key_only_schema, "key")] if family.lead else []
            )
            Family.create(spark, path, boundaries, members)

    run_in_parallel(spark, write_family, families_df.collect())


def register_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the default policy for every unmanaged family and return the updated policy table."""
    catalog = Catalog.at(spark, sf_dir)
    registry = PolicyRegistry.create(
        arcade.create_temp_warehouse(spark), catalog.policies
    )
    registry.submit(
        catalog.functions.join(catalog.members, "function_id", "left_semi"), arcade.NOW
    )
    return registry.read().select(
        "policy_id",
        "insert_time",
        "db_name",
        "function_name",
        "days_to_keep_data",
        "num_future_partitions",
        "boundary_unit",
        "is_active",
        "is_archive",
    )
