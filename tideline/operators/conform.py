"""Validate and cast raw rows to a table's declared schema. Values are never truncated or adjusted to fit."""

import contextlib
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tideline.errors import SchemaMismatch
from tideline.functions.names import quoted
from tideline.functions.parsing import parse_text
from tideline.operators.groups import add_row_numbers

# Column listing a rejected row's validation errors, each with column_name, reason and raw_value.
REASONS_COLUMN = "reasons"

# Column rules that have no Spark schema equivalent and are stored as field metadata.
RULE_METADATA_KEYS = ("source", "max_length", "default", "computed", "identity")


@dataclass(frozen=True)
class DeclaredColumn:
    """Definition of a column in the target table.

    Values come from the raw column ``source`` (``name`` by default) or, if that column is absent, from
    the SQL expression ``default``. ``computed`` is a SQL expression over the other declared columns.
    """

    name: str
    data_type: DataType
    source: str | None = None
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    computed: str | None = None
    identity: bool = False


class ConformResult(NamedTuple):
    """The sound rows in the declared order and types, and the others unchanged with ``REASONS``."""

    rows: DataFrame
    rejects: DataFrame


class _ParsedColumn(NamedTuple):
    value: Column
    faults: dict[str, Column]


def declared_schema(columns: Sequence[DeclaredColumn]) -> StructType:
    """Build the schema for a stored table, preserving each column's rules as field metadata."""
    return StructType(
        [
            StructField(
                col.name,
                col.data_type,
                not col.required,
                {key: getattr(col, key) for key in RULE_METADATA_KEYS},
            )
            for col in columns
        ]
    )


def declared_columns(schema: StructType) -> list[DeclaredColumn]:
    """Invert ``declared_schema``. A schema without rule metadata defines only types and required columns."""
    return [
        DeclaredColumn(
            field.name,
            field.dataType,
            required=not field.nullable,
            **{
                rule: value
                for rule, value in field.metadata.items()
                if rule in RULE_METADATA_KEYS
            },
        )
        for field in schema
    ]


def conform(
    raw_df: DataFrame,
    columns: Sequence[DeclaredColumn],
    order: Sequence[str] = (),
    first_id: int = 1,
) -> ConformResult:
    """Validate ``raw_df`` against ``columns`` and split it into valid and rejected rows.

    An identity column numbers the valid rows from ``first_id``, sorted by the raw columns in ``order``.
    Without one, this is only a filter and a projection, so it also supports streaming DataFrames.
    """
    parsed_columns = _parse_columns(columns, raw_df.schema)
    is_invalid = _has_errors(parsed_columns)

    identity = next((column for column in columns if column.identity), None)
    values = [parsed.value.alias(column.name) for column, parsed in parsed_columns]
    valid_df = raw_df.filter(~is_invalid)
    if identity is None:
        valid_df = valid_df.select(*values)
    elif not order:
        raise SchemaMismatch(
            f"identity column {identity.name} needs an order to count in"
        )
    else:
        sort_keys = [f"_rank_{position}" for position in range(len(order))]
        keyed_df = valid_df.select(
            *values,
            *(F.col(name).alias(sort_key) for name, sort_key in zip(order, sort_keys)),
        )
        valid_df = add_row_numbers(keyed_df, sort_keys, identity.name, first_id)
    rejects_df = raw_df.filter(is_invalid).withColumn(
        REASONS_COLUMN, _reject_reasons(parsed_columns)
    )
    return ConformResult(valid_df.select(*map(_output_column, columns)), rejects_df)


@contextlib.contextmanager
def conformed_once(
    batch: DataFrame, columns: Sequence[DeclaredColumn]
) -> Iterator[ConformResult]:
    """Yield a cached ``conform`` result for a micro-batch that is read several times.

    Each row is parsed once and cached until the context exits; cached data lost with an executor is
    recomputed. Identity columns are not supported.
    """
    if any(column.identity for column in columns):
        raise SchemaMismatch("a batch has no order for an identity column to count in")
    parsed_columns = _parse_columns(columns, batch.schema)
    values = F.struct(
        *(parsed.value.alias(column.name) for column, parsed in parsed_columns)
    )
    result = F.when(
        _has_errors(parsed_columns),
        F.struct(F.lit(None).alias("row"), F.struct("*").alias("raw")),
    ).otherwise(F.struct(values.alias("row"), F.lit(None).alias("raw")))
    parsed_df = batch.select(F.inline(F.array(result))).persist()
    try:
        valid_df, rejects_df = (
            parsed_df.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in ("row", "raw")
        )
        yield ConformResult(
            valid_df.select(*map(_output_column, columns)),
            rejects_df.withColumn(REASONS_COLUMN, _reject_reasons(parsed_columns)),
        )
    finally:
        parsed_df.unpersist()


def explode_reject_reasons(rejects_df: DataFrame, row_id: str) -> DataFrame:
    """Return one row per rejected row and invalid column."""
    return rejects_df.select(row_id, F.inline(REASONS_COLUMN))


def _parse_columns(
    columns: Sequence[DeclaredColumn], schema: StructType
) -> list[tuple[DeclaredColumn, _ParsedColumn]]:
    return [
        (column, _read(column, schema))
        for column in columns
        if not (column.computed or column.identity)
    ]


def _has_errors(
    parsed_columns: Sequence[tuple[DeclaredColumn, _ParsedColumn]],
) -> Column:
    return reduce(
        operator.or_,
        (error for _, parsed in parsed_columns for error in parsed.faults.values()),
        F.lit(False),
    )


def _reject_reasons(
    parsed_columns: Sequence[tuple[DeclaredColumn, _ParsedColumn]],
) -> Column:
    reasons = [
        _reject_reason(column, parsed)
        for column, parsed in parsed_columns
        if parsed.faults
    ]
    reason_type = (
        "array<struct<column_name: string, reason: string, raw_value: string>>"
    )
    return F.array_compact(F.array(*reasons).cast(reason_type))


def _read(column: DeclaredColumn, schema: StructType) -> _ParsedColumn:
    """Build a column's value expression for valid rows and a non-null predicate for each validation error."""
    source = column.source or column.name
    if source not in schema.names:
        if column.required and column.default is None:
            raise SchemaMismatch(f"the input lacks {source}, which is required")
        return _ParsedColumn(
            F.expr(column.default or "NULL").cast(column.data_type), {}
        )

    raw_value = F.col(quoted(source))
    raw_type = schema[source].dataType
    errors = {}
    if raw_type.simpleString() == column.data_type.simpleString():
        value, is_missing = raw_value, raw_value.isNull()
    elif isinstance(raw_type, StringType):
        text = F.trim(raw_value)
        value = text.try_cast(column.data_type)
        is_missing = raw_value.isNull() | (text == "")
        errors["bad_value"] = ~is_missing & parse_text(text, column.data_type).isNull()
    else:
        value = raw_value.try_cast(column.data_type)
        is_missing = raw_value.isNull()
        errors["bad_value"] = ~value.try_cast(raw_type).eqNullSafe(raw_value)
    if column.required:
        errors["missing"] = is_missing
    if column.max_length is not None:
        errors["too_long"] = value.isNotNull() & (F.length(value) > column.max_length)
    return _ParsedColumn(value, errors)


def _reject_reason(column: DeclaredColumn, parsed: _ParsedColumn) -> Column:
    source = column.source or column.name
    reason = F.coalesce(*(F.when(error, name) for name, error in parsed.faults.items()))
    raw_value = F.col(quoted(source)).cast("string")
    return F.when(reason.isNotNull(), F.struct(F.lit(source), reason, raw_value))


def _output_column(column: DeclaredColumn) -> Column:
    value = F.expr(column.computed or quoted(column.name))
    return (
        value.cast(column.data_type).alias(column.name)
        if column.computed or column.identity
        else value
    )
