"""Schema evolution: add or widen a stored table's columns without rewriting partitions or archives.

Only the stored schema changes. Spark's Parquet reader then fills an added column with its default in files that
lack it, and widens values from older files on read.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from tideline.errors import InvalidSetup
from tideline.functions.names import late_table_name
from tideline.operators.conform import DeclaredColumn, declared_schema
from tideline.sources.change import changing, retried
from tideline.sources.family import Family
from tideline.sources.layout import PREVIOUS_TYPES, EXISTS_DEFAULT

# Within a chain, each type can be widened losslessly to any later type.
TYPE_WIDENING_CHAINS = [
    ("tinyint", "smallint", "int", "bigint"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
]


@retried
def alter_columns(
    family: Family,
    table: str,
    add: Sequence[DeclaredColumn] = (),
    widen: Mapping[str, DataType] = {},
) -> None:
    """Add columns and widen column types in a table and in its staging and late-rows tables.

    Existing rows, including archived ones, read each new column as its default evaluated at the time of this call.
    The whole change is rejected if it could lose data or leave a required column null.
    """
    with changing(family) as change:
        layout = change.base.layout
        old_table = change.table(table)
        column_names = [
            name.lower()
            for name in [*old_table.schema.names, *(column.name for column in add)]
        ]
        if len(set(column_names)) < len(column_names) or not set(widen) <= set(
            old_table.schema.names
        ):
            raise InvalidSetup(
                f"columns to add must be new to {table}, and columns to widen must not"
            )
        existing_fields = [
            _widen_field(field, widen.get(field.name, field.dataType))
            for field in old_table.schema
        ]
        schema = StructType(
            [*existing_fields, *(_added(family.spark, column) for column in add)]
        )
        for name in [
            *layout.with_staging(table),
            *layout.tables.keys() & {late_table_name(table)},
        ]:
            if old_table.has_structure(layout.table(name).schema):
                change.alter_table(name, schema=schema)


def _widen_field(field: StructField, new_type: DataType) -> StructField:
    old_type = field.dataType
    if old_type == new_type:
        return field
    if isinstance(old_type, DecimalType) and isinstance(new_type, DecimalType):
        is_wider = (
            new_type.precision - old_type.precision
            >= new_type.scale - old_type.scale
            >= 0
        )
    else:
        type_names = [old_type.simpleString(), new_type.simpleString()]
        is_wider = any(
            [name for name in chain if name in type_names] == type_names
            for chain in TYPE_WIDENING_CHAINS
        )
    if not is_wider:
        raise InvalidSetup(
            f"{field.name} cannot be widened from {old_type.simpleString()} to {new_type.simpleString()}"
        )
    previous_types = [*field.metadata.get(PREVIOUS_TYPES, []), old_type.simpleString()]
    return StructField(
        field.name,
        new_type,
        field.nullable,
        field.metadata | {PREVIOUS_TYPES: previous_types},
    )


def _added(spark: SparkSession, column: DeclaredColumn) -> StructField:
    """Build a new column's field. The default is evaluated once, so even ``current_date()`` is fixed for old rows."""
    if column.computed or column.identity:
        raise InvalidSetup(
            f"{column.name} would need a value of its own in every stored row"
        )
    default = F.expr(column.default or "NULL").cast(column.data_type)
    serialized = default.cast("string")
    deserialized = default.cast("string").cast(column.data_type)
    default_hex, round_trips = (
        spark.range(1).select(F.hex(serialized), deserialized == default).first()
        if column.default
        else (None, None)
    )
    if (
        default_hex is None
        and column.required
        or default_hex is not None
        and not round_trips
    ):
        raise InvalidSetup(
            f"{column.name} needs a plain default for the rows that are stored already"
        )
    default_sql = (
        "NULL"
        if default_hex is None
        else f"CAST(CAST(X'{default_hex}' AS string) AS {column.data_type.simpleString()})"
    )
    (field,) = declared_schema([column])
    return StructField(
        field.name,
        field.dataType,
        field.nullable,
        field.metadata | {EXISTS_DEFAULT: default_sql},
    )
