"""DataFrame operations for decoding, encoding, profiling and routing partition keys."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.periods import time_literal
from tideline.functions.time_keys import (
    KEY_WIDTHS,
    KeyClass,
    decode_key,
    encode_key,
    key_width,
)
from tideline.operators.groups import skew_safe_join, union_with_label
from tideline.operators.range_join import UPPER_BOUND, LOWER_BOUND, join_ranges
from tideline.session import run_in_parallel
from tideline.sources.scratch import materialize
from tideline.sources.tables import KeyedTable

# Keys of these widths are too short to encode a time and are treated as missing values.
EMPTY_KEY_WIDTHS = (1, 2, 3, 4, 5, 7)


def decode_keys(df: DataFrame, key: str, strict: bool = False) -> DataFrame:
    """Decode the integer key into ``key_ts`` and add a ``status`` of ok, empty or invalid.

    With ``strict``, an invalid key fails the job instead of being flagged.
    """
    key_col, key_ts = F.col(key), F.col("key_ts")
    is_empty = key_col.isNull() | key_width(key_col).isin(*EMPTY_KEY_WIDTHS)
    status = (
        F.when(key_ts.isNotNull(), "ok").when(is_empty, "empty").otherwise("invalid")
    )
    decoded_df = df.withColumn("key_ts", decode_key(key)).withColumn("status", status)
    if not strict:
        return decoded_df
    error_message = F.concat(F.lit("invalid time key "), key_col.cast("string"))
    return decoded_df.filter(
        F.assert_true(F.col("status") != "invalid", error_message).isNull()
    )


def encode_keys(
    df: DataFrame, column: str, widths: Iterable[int] = KEY_WIDTHS
) -> DataFrame:
    """Encode the time in ``column`` as an integer ``key_<width>`` column for each width."""
    return df.withColumns(
        {f"key_{width}": encode_key(F.col(column), width) for width in widths}
    )


def profile_keys(tables: Iterable[KeyedTable]) -> DataFrame:
    """Return the row count, null and invalid key counts, and time range per table and key width.

    Time keys and nulls have width 0. Raises if a key is neither a time nor an integer type.
    """
    return union_with_label(
        {table.name: _profile_key(table.rows, table.key) for table in tables}
    )


def _profile_key(df: DataFrame, key: str) -> DataFrame:
    key_class = KeyClass.of(df.schema[key].dataType)
    key_col = F.col(key)
    if key_class is KeyClass.TIME:
        source_df, row_count = df, F.lit(1)
        width = F.lit(0)
        key_ts = key_col.cast("timestamp_ntz")
    else:
        # Integer keys have low cardinality, so decode each distinct key only once.
        source_df = df.groupBy(key).count()
        row_count = F.col("count")
        width = F.coalesce(key_width(key_col), F.lit(0))
        key_ts = decode_key(key)
    keys_df = source_df.select(
        width.alias("width"),
        F.lit(key_class.value).alias("key_class"),
        key_col.isNull().alias("is_null"),
        key_ts.alias("moment"),
        row_count.alias("copies"),
    )
    return keys_df.groupBy("width", "key_class").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(is_null, copies, 0)) AS null_rows"),
        F.expr("sum(IF(NOT is_null AND moment IS NULL, copies, 0)) AS invalid_rows"),
        F.expr("min(moment) AS min_ts"),
        F.expr("max(moment) AS max_ts"),
    )


def assign_partitions(
    df: DataFrame, key: str, boundaries: Boundaries | DataFrame
) -> DataFrame:
    """Add each row's ``partition_number`` and that partition's bounds, ``lo`` and ``hi``.

    Boundaries passed as a DataFrame with a ``boundary`` column are not collected to the driver; see ``join_ranges``.
    """
    if isinstance(boundaries, DataFrame):
        renames = {PARTITION: "partition_number", LOWER_BOUND: "lo", UPPER_BOUND: "hi"}
        return (
            join_ranges(df, key, boundaries)
            .drop(*renames.values())
            .withColumnsRenamed(renames)
        )
    partition_col = F.col(PARTITION)
    new_columns = {
        "partition_number": partition_col,
        "lo": boundaries.lo(partition_col),
        "hi": boundaries.hi(partition_col),
    }
    return boundaries.place(df, key).withColumns(new_columns).drop(PARTITION)


def audit_integer_routing(
    df: DataFrame, key: str, boundaries: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare each integer key's partition by numeric value with its partition by decoded time.

    A key of the wrong width, such as a daily key among hourly keys, is flagged ``is_misrouted``. It is
    also flagged ``is_purged_early`` if it lands in an expired partition while its correct partition is
    still retained. Integer keys have low cardinality, so each distinct key is checked only once.
    """
    keys_df = materialize(
        df.select(key).distinct().withColumn("_moment", decode_key(key)), "keys"
    )
    time_boundaries_df = boundaries.select(decode_key("boundary").alias("boundary"))
    join_args = [
        (keys_df.select(key), key, boundaries),
        (keys_df.dropna(), "_moment", time_boundaries_df),
    ]
    by_number_df, by_time_df = run_in_parallel(
        df.sparkSession, lambda args: join_ranges(*args), join_args
    )

    def is_expired(upper_bound: Column) -> Column:
        return F.coalesce(upper_bound < time_literal(cutoff), F.lit(False))

    expected_df = by_time_df.select(
        key,
        F.col(PARTITION).alias("time_partition"),
        is_expired(F.col(UPPER_BOUND)).alias("_is_due"),
    )
    is_misrouted = F.coalesce(F.col("time_partition") != F.col(PARTITION), F.lit(False))
    audit_df = by_number_df.join(expected_df, key, "left").select(
        key,
        F.col(PARTITION).alias("partition_number"),
        "time_partition",
        is_misrouted.alias("is_misrouted"),
        (is_misrouted & is_expired(decode_key(UPPER_BOUND)) & ~F.col("_is_due")).alias(
            "is_purged_early"
        ),
    )
    return skew_safe_join(df, materialize(audit_df, "verdicts"), [key])
