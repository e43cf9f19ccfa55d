"""Catalog reports on family membership and staging table schemas.

Table names and column definitions compress so well that millions fit in files below Spark's broadcast threshold,
then expand roughly 50x in memory. The staging reports therefore use sort-merge join hints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.names import STAGING_SUFFIX
from tideline.functions.time_keys import DECLARED_KEY_CLASSES, key_width
from tideline.operators.groups import skew_safe_join
from tideline.sources.catalog import Catalog, lowercase_name_columns

TABLE_NAME_COLUMNS = ["db_name", "schema_name", "table_name"]

# Column properties that must match for a partition switch to be allowed; the first mismatch is reported.
SWITCH_COMPATIBILITY_EXPRS = {
    "name": "lower(column_name)",
    "type": "lower(data_type), max_length, num_precision, num_scale",
    "nullability": "is_nullable",
    "computed": "computed_text",
    "key": "key_ordinal, is_descending",
}

# Spark types and the declared types they represent losslessly. tinyint is unsigned, so it needs SMALLINT.
SPARK_TYPES = {
    "BOOLEAN": ["bit"],
    "SMALLINT": ["tinyint", "smallint"],
    "INT": ["int"],
    "BIGINT": ["bigint"],
    "FLOAT": ["real"],
    "DOUBLE": ["float"],
    "DECIMAL(10,4)": ["smallmoney"],
    "DECIMAL(19,4)": ["money"],
    "DATE": ["date"],
    "TIMESTAMP_NTZ": ["datetime", "datetime2", "smalldatetime"],
    "STRING": [
        "char",
        "nchar",
        "varchar",
        "nvarchar",
        "text",
        "ntext",
        "xml",
        "sysname",
        "uniqueidentifier",
    ],
    "BINARY": ["binary", "varbinary", "image", "geography", "geometry", "hierarchyid"],
    "VARIANT": ["sql_variant"],
}


def get_family_members(catalog: Catalog) -> DataFrame:
    """Return each function's member tables (which expire together), key class, key width and row count."""
    row_counts = catalog.base_sizes.groupBy("table_id").agg(
        F.expr("sum(row_total) AS row_count")
    )
    member_names_sql = "listagg(concat(schema_name, '.', table_name), ', ') WITHIN GROUP (ORDER BY table_id)"
    members = (
        catalog.members.join(row_counts, "table_id", "left")
        .groupBy("function_id")
        .agg(
            F.expr("count(*) AS member_count"),
            F.expr(f"{member_names_sql} AS member_names"),
            F.expr("sum(row_count) AS row_count"),
        )
    )
    key_widths = catalog.slots.groupBy("function_id").agg(
        key_width(F.min("boundary_int")).alias("key_width")
    )
    key_class_entries = ", ".join(
        f"'{name}', {key_class.value}"
        for name, key_class in DECLARED_KEY_CLASSES.items()
    )
    return (
        catalog.functions.join(members, "function_id", "left")
        .join(key_widths, "function_id", "left")
        .selectExpr(
            "function_id",
            "coalesce(member_count, 0) AS member_count",
            "member_names",
            f"try_element_at(map({key_class_entries}), lower(key_type)) AS key_class",
            "key_width",
            "coalesce(row_count, 0) AS row_count",
        )
    )


def get_staging_pairs(catalog: Catalog) -> DataFrame:
    """Return ``table_id`` and ``staging_id`` for every table that has a staging table."""
    tables = catalog.tables.withColumns(lowercase_name_columns(*TABLE_NAME_COLUMNS))
    expected_staging = tables.withColumn(
        "table_name", F.concat("table_name", F.lit(STAGING_SUFFIX.lower()))
    )
    staging_candidates = tables.select(
        *TABLE_NAME_COLUMNS, F.col("table_id").alias("staging_id")
    )
    return expected_staging.join(
        staging_candidates.hint("merge"), TABLE_NAME_COLUMNS
    ).select("table_id", "staging_id")


def find_staging_mismatches(catalog: Catalog) -> DataFrame:
    """Find schema drift between tables and their staging tables, with the ``problem`` for each mismatched column."""
    properties_sql = ", ".join(
        f"struct({fields}) AS {name}"
        for name, fields in SWITCH_COMPATIBILITY_EXPRS.items()
    )
    staging_pairs = get_staging_pairs(catalog)

    def get_column_properties(id_column: str, alias: str) -> DataFrame:
        columns = catalog.columns.selectExpr(
            f"table_id AS {id_column}",
            "column_no",
            f"struct({properties_sql}) AS {alias}",
        )
        return columns.hint("merge").join(staging_pairs, id_column)

    mismatch_cases = " ".join(
        f"WHEN own.{name} != staged.{name} THEN '{name}'"
        for name in SWITCH_COMPATIBILITY_EXPRS
    )
    problem_sql = f"CASE WHEN staged IS NULL THEN 'missing' WHEN own IS NULL THEN 'extra' {mismatch_cases} END"
    join_keys = ["table_id", "staging_id", "column_no"]
    return (
        get_column_properties("table_id", "own")
        .join(get_column_properties("staging_id", "staged"), join_keys, "full")
        .selectExpr(*join_keys, f"{problem_sql} AS problem")
        .filter("problem IS NOT NULL")
    )


def build_staging_definitions(catalog: Catalog) -> DataFrame:
    """Return the column definitions each member table's staging table needs to accept a partition switch.

    ``definition`` is DDL that ``StructType.fromDDL`` can parse, or null for a type Spark does not support.
    Compression is taken from the table's oldest partition, which is the next to be switched out.
    """
    type_entries = ", ".join(
        f"'{declared_type}', '{spark_type}'"
        for spark_type, declared_types in SPARK_TYPES.items()
        for declared_type in declared_types
    )
    spark_type_sql = f"""IF(lower(data_type) IN ('decimal', 'numeric'),
        concat('DECIMAL(', coalesce(num_precision, 18), ',', coalesce(num_scale, 0), ')'),
        try_element_at(map({type_entries}), lower(data_type)))"""
    quoted_name_sql = "concat('`', replace(column_name, '`', '``'), '`')"
    table_compression = catalog.base_sizes.groupBy("table_id").agg(
        F.min_by("compression_kind", F.struct("partition_number", "index_no")).alias(
            "compression_kind"
        )
    )
    member_tables = catalog.members.join(table_compression, "table_id", "left")
    return skew_safe_join(
        catalog.columns.hint("merge"), member_tables, ["table_id"]
    ).selectExpr(
        "table_id",
        f"concat(table_name, '{STAGING_SUFFIX}') AS staging_name",
        "column_no",
        f"concat({quoted_name_sql}, ' ', {spark_type_sql}, IF(is_nullable, '', ' NOT NULL')) AS definition",
        "key_ordinal",
        "IF(key_ordinal IS NULL, NULL, IF(is_descending, 'DESC', 'ASC')) AS key_direction",
        "compression_kind",
    )
