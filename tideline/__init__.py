"""Tideline manages sliding-window retention for time-partitioned tables on Spark."""

from tideline.fleet.space import space_by_state, warehouse_folders
from tideline.functions.boundaries import Boundaries
from tideline.functions.periods import Unit
from tideline.jobs.in_place import maintain_in_place, maintain_registered
from tideline.jobs.maintenance import maintain
from tideline.jobs.registry import PolicyRegistry
from tideline.jobs.restoring import restore_in_place
from tideline.jobs.schedule import maintain_all
from tideline.jobs.shared_table import purge_shared_table
from tideline.operators.conform import DeclaredColumn
from tideline.operators.loading import append, declare_unique_key, load_raw, upsert
from tideline.operators.restructuring import alter_columns
from tideline.operators.rewriting import (
    cluster_partitions,
    compact_partitions,
    declare_layout,
)
from tideline.operators.space import space_used
from tideline.operators.storing import (
    onboard,
    read_consistently,
    read_range,
    store_family,
)
from tideline.plans.policy import Policy
from tideline.session import local_session
from tideline.sources.archive import Archive
from tideline.sources.audit_log import AuditLog
from tideline.sources.catalog import Catalog
from tideline.sources.family import Family
from tideline.sources.layout import SortKey
from tideline.sources.plain_tables import AdoptedTable, RegisteredTable
from tideline.sources.tables import KeyedTable
from tideline.sources.warehouse import Warehouse

__all__ = [
    "AdoptedTable",
    "Archive",
    "AuditLog",
    "Boundaries",
    "Catalog",
    "DeclaredColumn",
    "Family",
    "KeyedTable",
    "Policy",
    "PolicyRegistry",
    "RegisteredTable",
    "SortKey",
    "Unit",
    "Warehouse",
    "alter_columns",
    "append",
    "cluster_partitions",
    "compact_partitions",
    "declare_layout",
    "declare_unique_key",
    "load_raw",
    "local_session",
    "maintain",
    "maintain_all",
    "maintain_in_place",
    "maintain_registered",
    "onboard",
    "purge_shared_table",
    "read_consistently",
    "read_range",
    "restore_in_place",
    "space_by_state",
    "space_used",
    "store_family",
    "upsert",
    "warehouse_folders",
]
