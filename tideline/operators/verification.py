"""Verify, per partition, that a copy contains exactly the same rows as its source.

Both DataFrames must have the table's columns plus ``PARTITION``.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.functions.boundaries import PARTITION
from tideline.functions.hashing import row_hash
from tideline.functions.names import quoted
from tideline.sources.tally import Tally

# Batch size for generating a row's duplicates, so the work can be spread across tasks.
COPIES_AT_ONCE = 65_536

# Split the row hash into three chunks that can be summed over trillions of rows without bigint overflow.
HASH_CHUNK_EXPRS = [
    f"(shiftright(_hash, {bits}) & {2**22 - 1})" for bits in (0, 21, 42)
]


class Checksum(Tally):
    """Row count and hash sums of a write's input, used to verify the stored output."""

    def __init__(self):
        super().__init__(
            **{
                f"sum_{index}": F.expr(f"sum({chunk_expr})")
                for index, chunk_expr in enumerate(HASH_CHUNK_EXPRS)
            }
        )

    def on(self, df: DataFrame) -> DataFrame:
        return super().on(df.withColumn("_hash", row_hash(df.schema))).drop("_hash")

    def matches(self, stored_df: DataFrame) -> bool:
        """Return whether the rows read back match the rows written. Column order must be the same."""
        actual_metrics = (
            stored_df.select(row_hash(stored_df.schema).alias("_hash"))
            .agg(*self._measures.values())
            .first()
        )
        return list(actual_metrics) == [self[name] for name in self._measures]


def find_mismatched_partitions(
    source_df: DataFrame, target_df: DataFrame, schema: StructType
) -> list[int]:
    """Return the partitions whose row count or hash sums differ. Only partial aggregates are shuffled.

    Use this to validate a newly written copy, and ``compare_rows`` for an exact comparison.
    """
    signed_dfs = [
        df.select(PARTITION, F.lit(sign).alias("sign"), row_hash(schema).alias("_hash"))
        for df, sign in ((source_df, 1), (target_df, -1))
    ]
    mismatch_expr = " OR ".join(
        f"sum(sign * {term}) != 0" for term in ["1", *HASH_CHUNK_EXPRS]
    )
    comparison_df = (
        signed_dfs[0]
        .union(signed_dfs[1])
        .groupBy(PARTITION)
        .agg(F.expr(mismatch_expr).alias("differs"))
    )
    return sorted(number for number, _ in comparison_df.filter("differs").collect())


def compare_rows(table: DataFrame, archive: DataFrame, schema: StructType) -> DataFrame:
    """Compare a table and its archive as multisets of full rows, so duplicates count.

    For each partition, return the row count on each side, the number of rows absent from the archive
    (``missing_rows``) or present only in it (``extra_rows``), and ``is_match``.
    """
    counts_df = _copies(table, archive, schema)
    return counts_df.groupBy(F.col(PARTITION).alias("partition_number")).agg(
        F.expr("sum(_live) AS rows_table"),
        F.expr("sum(_archived) AS rows_archive"),
        F.expr("sum(greatest(_live - _archived, 0)) AS missing_rows"),
        F.expr("sum(greatest(_archived - _live, 0)) AS extra_rows"),
        F.expr("bool_and(_live = _archived) AS is_match"),
    )


def find_missing_rows(
    table: DataFrame, archive: DataFrame, schema: StructType
) -> DataFrame:
    """Return the rows that ``compare_rows`` counts as missing from the archive, with their partition number."""
    batch_end_expr = f"least(_first_copy + {COPIES_AT_ONCE} - 1, _live)"
    return (
        _copies(table, archive, schema)
        .filter("_live > _archived")
        .withColumn(
            "_first_copy",
            F.expr(f"explode(sequence(_archived + 1, _live, {COPIES_AT_ONCE}))"),
        )
        .repartition(PARTITION, "_first_copy", row_hash(schema))
        .withColumn(
            "_copy", F.expr(f"explode(sequence(_first_copy, {batch_end_expr}))")
        )
        .selectExpr(*map(quoted, schema.names), PARTITION)
    )


def _copies(table: DataFrame, archive: DataFrame, schema: StructType) -> DataFrame:
    """Count each distinct row per partition in the table (``_live``) and the archive (``_archived``)."""
    columns = [PARTITION, *map(quoted, schema.names)]
    # groupBy rejects variant columns and normalizes -0.0 to 0.0, so group those columns by their JSON form.
    json_cols = [
        quoted(field.name)
        for field in schema
        if re.search("variant|double|float", field.dataType.json())
    ]
    group_keys = [
        F.expr(f"to_json(struct({name}))" if name in json_cols else name)
        for name in columns
    ]
    combined_df = table.selectExpr(*columns, "true AS _is_live").union(
        archive.selectExpr(*columns, "false")
    )
    return combined_df.groupBy(*group_keys).agg(
        F.expr("count_if(_is_live) AS _live"),
        F.expr("count_if(NOT _is_live) AS _archived"),
        *(F.expr(f"any_value({name}) AS {name}") for name in json_cols),
    )
