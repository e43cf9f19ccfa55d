"""Reports on the sliding windows of all databases as of the catalog snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tideline.fleet import capacity, exports, head, packing, policies, structure, tail
from tideline.queries.arcade import NOW
from tideline.sources.catalog import PAGES_PER_MB, Catalog


def validate_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report policy validation errors and families without a policy, without running maintenance."""
    return policies.validate_policies(Catalog.at(spark, sf_dir))


def family_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each partition function with its member tables, key type and row count."""
    return structure.get_family_members(Catalog.at(spark, sf_dir))


def staging_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List staging table columns whose schema drift would make a partition switch fail."""
    return structure.find_staging_mismatches(Catalog.at(spark, sf_dir))


def staging_definitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Spark type, clustered key and compression for each column of each table's staging clone."""
    return structure.build_staging_definitions(Catalog.at(spark, sf_dir))


def archive_target_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target archive of each pending export and the number of other exports that collide with it."""
    return exports.plan_archive_targets(Catalog.at(spark, sf_dir), NOW)


def expired_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the expired partitions to purge and merge across all databases."""
    return tail.expired_partitions(Catalog.at(spark, sf_dir), NOW)


def reclaimable_storage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the storage that a purge and merge would free under each policy."""
    return tail.reclaimable_storage(Catalog.at(spark, sf_dir), NOW)


def orphaned_storage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List storage that no partition references, which maintenance will therefore never free."""
    return tail.find_orphaned_storage(Catalog.at(spark, sf_dir))


def expiry_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much data expires per database and day over the next year."""
    return tail.build_expiry_calendar(Catalog.at(spark, sf_dir), NOW, days_ahead=365)


def boundary_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find boundaries at either end of a managed partition function that are not exactly one unit apart."""
    return head.find_boundary_gaps(Catalog.at(spark, sf_dir), NOW)


def head_runway(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how far into the future each managed partition function has partitions."""
    return head.compute_future_coverage(Catalog.at(spark, sf_dir), NOW)


def overrun_heads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List managed partition functions that have rows beyond their last boundary."""
    return head.find_nonempty_last_partitions(Catalog.at(spark, sf_dir), NOW)


def split_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the boundaries to add across all databases, flagging splits of non-empty partitions."""
    return head.plan_splits(Catalog.at(spark, sf_dir), NOW)


def new_storage_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the storage to create for new partitions under policies that use dedicated storage per partition."""
    return head.plan_new_storage(Catalog.at(spark, sf_dir), NOW)


def last_partition_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each table's last partition size, to use as the initial size of its next partition."""
    return capacity.get_last_partition_sizes(Catalog.at(spark, sf_dir)).drop(
        "table_name"
    )


def forecast_partition_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each table's next partition size from its growth, with the last size as a baseline."""
    return capacity.forecast_partition_sizes(Catalog.at(spark, sf_dir))


def oversized_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find partitions with over four times their table's typical row count, suggesting missed splits or spikes."""
    return capacity.find_oversized_partitions(Catalog.at(spark, sf_dir), factor=4)


def coalesce_small_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan merges of each family's adjacent closed partitions into ranges of up to 128 MB."""
    return packing.coalesce_small_partitions(
        Catalog.at(spark, sf_dir), NOW, 128 * PAGES_PER_MB
    )
