"""Profile columns and stored data files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tideline.functions.boundaries import PARTITION
from tideline.functions.names import quoted
from tideline.functions.periods import integer_div
from tideline.operators.groups import skew_safe_join, union_with_label
from tideline.operators.rewriting import MB
from tideline.operators.sorted_runs import get_file_key_ranges
from tideline.plans.policy import HEADROOM_MB
from tideline.session import create_small_df
from tideline.sources.catalog import Catalog
from tideline.sources.family import Snapshot
from tideline.sources.layout import FILE, ROW_INDEX

DECLARED_TYPE_COLUMNS = [
    "data_type",
    "max_length",
    "num_precision",
    "num_scale",
    "is_nullable",
]

# Sort order is checked in blocks of this many rows, so a very large file is spread over several tasks.
BLOCK_ROWS = 65_536

# Broadcast the per-file row offsets (about 100 bytes each) for up to this many files.
MAX_BROADCAST_FILES = 200_000


def compute_column_stats(rows: DataFrame) -> DataFrame:
    """Compute each column's ordinal position, row count, null count and maximum length (``longest``) in one scan."""
    column_stats = []
    for ordinal, field in enumerate(rows.schema, 1):
        column = quoted(field.name)
        has_length = isinstance(field.dataType, StringType | BinaryType)
        stat_exprs = [
            f"{ordinal} AS column_no",
            "count(*) AS row_count",
            f"count(*) - count({column}) AS null_count",
            f"{f'max(length({column}))' if has_length else 'int(NULL)'} AS longest",
        ]
        column_stats.append(
            F.struct(F.lit(field.name).alias("column_name"), *map(F.expr, stat_exprs))
        )
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_columns(
    tables: Mapping[str, DataFrame], catalog: Catalog, db_name: str, schema_name: str
) -> DataFrame:
    """Return each column's observed statistics alongside its declared type from the catalog, if it has one."""
    observed_df = union_with_label(
        {name: compute_column_stats(df) for name, df in tables.items()}
    )
    catalog_tables = catalog.tables.filter(
        (F.lower("db_name") == db_name.lower())
        & (F.lower("schema_name") == schema_name.lower())
        & F.lower("table_name").isin([name.lower() for name in tables])
    )
    join_key = F.struct(F.lower("table_name"), F.lower("column_name")).alias("_column")
    declared_df = (
        catalog.columns.join(catalog_tables, "table_id")
        .groupBy(join_key)
        .agg(F.min_by(F.struct(*DECLARED_TYPE_COLUMNS), "column_no").alias("declared"))
    )
    return (
        observed_df.select("*", join_key)
        .join(declared_df, "_column", "left")
        .select(*observed_df.columns[:3], "declared.*", *observed_df.columns[3:])
    )


def read_with_row_positions(
    snapshot: Snapshot, table: str, partitions: Sequence[int] | None = None
) -> DataFrame:
    """Read a clustered table with each row's partition number, file ``codec`` and physical position ``row_pos``.

    ``row_pos`` starts at 1 in each partition and continues across its files, which are ordered by their first key.
    """
    folders = snapshot.layout.folders(table, partitions)
    family = snapshot.family
    rows = snapshot.scan(table, folders, positions=True)
    file_window = Window.partitionBy(PARTITION).orderBy("first", "last", FILE)
    first_pos = F.sum("row_count").over(file_window) - F.col("row_count") + 1
    codecs = family.listing.footers(
        create_small_df(family.spark, zip(folders), "folder string")
    ).select("name", "codec")
    key_ranges = get_file_key_ranges(snapshot, table, folders).join(
        codecs, family.listing.name_of(FILE) == F.col("name")
    )
    offsets = key_ranges.select(PARTITION, FILE, "codec", first_pos.alias("row_pos"))
    if snapshot.files(folders).count() <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    joined_df = skew_safe_join(rows, offsets, [PARTITION, FILE])
    return joined_df.withColumn("row_pos", F.col("row_pos") + F.col(ROW_INDEX))


def profile_layout(
    snapshot: Snapshot, table: str, unique_key: Sequence[str]
) -> DataFrame:
    """Scan the files of each non-empty partition and report key uniqueness, sort order and file overlap.

    A partition is sorted if the partition key never decreases within a file, with nulls lowest. A file
    overlaps if its key range shares a value with that of another file in the same partition.
    """
    rows = snapshot.scan(table, snapshot.layout.folders(table), positions=True)
    file_stats = _summarize_files(rows, snapshot.layout.table(table).key)
    file_window = Window.partitionBy(PARTITION).orderBy("least", "greatest", FILE)
    preceding_max = F.max("greatest").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (F.col("least") <= preceding_max) | (
        F.lead("least").over(file_window) <= F.col("greatest")
    )
    partition_stats = (
        file_stats.withColumn("overlaps", overlaps)
        .groupBy(PARTITION)
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("bool_and(is_sorted) AS is_sorted"),
            F.expr("count_if(overlaps) AS overlapping_files"),
        )
    )
    distinct_key_counts = (
        rows.select(PARTITION, *unique_key).distinct().groupBy(PARTITION).count()
    )
    return partition_stats.join(distinct_key_counts, PARTITION).selectExpr(
        f"{PARTITION} AS partition_number",
        "file_count",
        "row_count",
        "count = row_count AS is_unique",
        "is_sorted",
        "overlapping_files",
    )


def _summarize_files(rows: DataFrame, key: str) -> DataFrame:
    """Return each file's row count, min and max key (``least`` and ``greatest``), and whether it is sorted."""
    keys_df = rows.select(
        PARTITION,
        F.xxhash64(FILE).alias(FILE),
        ROW_INDEX,
        integer_div(F.col(ROW_INDEX), BLOCK_ROWS).alias("block"),
        F.col(key).alias("key"),
    )
    block_window = Window.partitionBy(PARTITION, FILE, "block").orderBy(ROW_INDEX)
    # Wrap the key in a struct so that null compares as the lowest value instead of as unknown.
    block_stats = (
        keys_df.withColumn(
            "falls", F.lag(F.struct("key")).over(block_window) > F.struct("key")
        )
        .groupBy(PARTITION, FILE, "block")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(key) < count(*) AS has_nulls"),
            F.expr("min(key) AS least"),
            F.expr("max(key) AS greatest"),
            F.expr("bool_or(falls) AS falls"),
        )
    )
    previous_block_max = F.lag("greatest").over(
        Window.partitionBy(PARTITION, FILE).orderBy("block")
    )
    is_out_of_order = (
        "falls OR previous > least OR (previous IS NOT NULL AND has_nulls)"
    )
    return (
        block_stats.withColumn("previous", previous_block_max)
        .groupBy(PARTITION, FILE)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(least) AS least"),
            F.expr("max(greatest) AS greatest"),
            F.expr(f"count_if({is_out_of_order}) = 0 AS is_sorted"),
        )
    )


def get_last_partition_sizes(snapshot: Snapshot) -> DataFrame:
    """Return the row count and bytes of each member table's last completed partition, and the size for its next one.

    The highest non-empty partition is still being written, so the one before it is measured, even if it is empty.
    """

    def measure_last_partition(table: str) -> DataFrame:
        partition_number = max(snapshot.layout.partitions(table), default=1) - 1
        folders = snapshot.layout.folders(table, [partition_number])
        rows = snapshot.scan(table, folders).selectExpr(
            "1L AS row_count", "0L AS length"
        )
        return rows.union(
            snapshot.files(folders).selectExpr("0L", "length")
        ).selectExpr(
            f"int({partition_number or 'NULL'}) AS partition_number",
            "coalesce(sum(row_count), 0) AS row_count",
            "coalesce(sum(length), 0) AS size_bytes",
        )

    sizes = union_with_label(
        {table: measure_last_partition(table) for table in snapshot.layout.members}
    )
    return sizes.withColumn(
        "size_mb", integer_div(F.col("size_bytes"), MB) + HEADROOM_MB
    )
