"""Row hashing that supports all column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    VariantType,
)

from tideline.functions.names import quoted

# The default JSON formats truncate timestamps to milliseconds.
JSON_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the columns in ``schema``.

    Spark's hash skips nulls and rejects maps, so each column also contributes a null flag, and
    nested values are serialized to JSON, which preserves the positions of their nulls. Spark also
    hashes -0.0 and 0.0 identically, so floating-point zeros contribute their string form too.
    """
    hash_inputs = []
    for field in schema:
        name = quoted(field.name)
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [
            f"{name} IS NULL",
            f"to_json({name}, {JSON_OPTIONS})" if is_nested else name,
        ]
        if isinstance(field.dataType, DoubleType | FloatType):
            hash_inputs.append(f"IF({name} = 0, string({name}), NULL)")
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")
