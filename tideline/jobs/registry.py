"""The stored policy table, with one retention policy per database and partition function."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.periods import time_literal
from tideline.operators.groups import add_row_numbers
from tideline.operators.unique_keys import keep_first, require_unique
from tideline.sources.catalog import FUNCTION_KEY_COLUMNS, lowercase_name_columns
from tideline.sources.change import changing, retried
from tideline.sources.family import Family
from tideline.sources.layout import Table
from tideline.sources.tables import SCHEMAS
from tideline.sources.warehouse import Warehouse

POLICIES_TABLE = "retention_policies"

# Defaults for a family: daily partitions, 180 days of retention and 30 future partitions created in advance.
DEFAULT_POLICY = {
    "days_to_keep_data": 180,
    "num_future_partitions": 30,
    "boundary_unit": "Day",
    "is_active": True,
    "is_merge": True,
    "is_split": True,
    "is_archive": False,
    "archive_path": None,
    "create_staging": True,
    "create_file_group": False,
    "file_group_path": None,
}


class PolicyRegistry:
    """A warehouse's policy table. Enforces required columns and a unique (database, function) key."""

    def __init__(self, warehouse: Warehouse):
        self._store = Family(warehouse.spark, warehouse.control_path)

    @classmethod
    def create(
        cls, warehouse: Warehouse, policies_df: DataFrame | None = None
    ) -> "PolicyRegistry":
        """Create the policy table, seeded with ``policies_df`` if given, and an empty audit log."""
        if policies_df is not None:
            require_unique(
                policies_df.withColumns(lowercase_name_columns()), FUNCTION_KEY_COLUMNS
            )
        table = Table(POLICIES_TABLE, StructType.fromDDL(SCHEMAS[POLICIES_TABLE]))
        store = Family.create(
            warehouse.spark, warehouse.control_path, Boundaries(), [table]
        )
        warehouse.log.create()
        if policies_df is not None:
            with changing(store) as change:
                change.add(POLICIES_TABLE, policies_df)
        return cls(warehouse)

    def exists(self) -> bool:
        return self._store.exists()

    def read(self) -> DataFrame:
        return self._store.read(POLICIES_TABLE)

    @retried
    def submit(
        self,
        functions_df: DataFrame,
        now: datetime,
        overrides: Mapping[str, object] | None = None,
    ) -> bool:
        """Insert the default policy, with ``overrides`` applied, for each function that has no policy.

        New ids continue from the highest stored one, in ``function_id`` order. Returns whether
        any policy was added.
        """
        with changing(self._store) as change:
            change.rely_on(POLICIES_TABLE)
            schema = change.base.layout.table(POLICIES_TABLE).schema
            existing_df = change.base.placed(POLICIES_TABLE).drop(PARTITION)
            join_key = F.struct(*lowercase_name_columns().values()).alias("_pair")
            incoming_df = functions_df.select(
                "function_id", *FUNCTION_KEY_COLUMNS, join_key
            )
            new_df = keep_first(incoming_df, ["_pair"], ["function_id"]).join(
                existing_df.select(join_key), "_pair", "left_anti"
            )
            (max_id,) = existing_df.agg(F.max("policy_id")).first()
            policy_columns = {
                name: F.lit(value).cast(schema[name].dataType)
                for name, value in {**DEFAULT_POLICY, **(overrides or {})}.items()
            }
            numbered_df = add_row_numbers(
                new_df, ["function_id"], "policy_id", first=(max_id or 0) + 1
            )
            return bool(
                change.add(
                    POLICIES_TABLE,
                    numbered_df.withColumns(
                        {"insert_time": time_literal(now), **policy_columns}
                    ),
                )
            )
