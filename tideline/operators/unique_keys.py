"""Report, reject or remove duplicates on a unique key. Null key values compare as equal.

Aggregations are used instead of window functions so that duplicates of a hot key are combined before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.errors import ConstraintViolated
from tideline.operators.groups import skew_safe_join
from tideline.operators.sifting import split_by_bloom_filter


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that occurs more than once, with its row count as ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def duplicate_keys(df: DataFrame, keys: Sequence[str], load_time_col: str) -> DataFrame:
    """Return each duplicate key's row count (``copies``), distinct row count (``variants``) and load time range.

    Keys are counted first, so only rows with duplicate keys are compared on all columns.
    """
    duplicates_df = skew_safe_join(
        df, count_duplicate_keys(df, keys).select(*keys), keys, "left_semi"
    )
    variants_df = duplicates_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return variants_df.groupBy(*keys).agg(
        F.sum("_copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min(load_time_col).alias("first_loaded"),
        F.max(load_time_col).alias("last_loaded"),
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise if it has duplicate keys. The check is eager, so it fails before any write."""
    duplicate = count_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise ConstraintViolated(
            f"a unique key repeats, for example {duplicate.asDict()}"
        )
    return df


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order`` (nulls first), counting dropped duplicates in ``ignored_rows``."""
    return _deduplicate(df, keys, order, first=True)


def keep_first_stable(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order``, breaking ties by position in ``df``.

    Keys are counted first, so full rows are shuffled only for keys that may be duplicated.
    """
    candidates_df, unique_df = split_by_bloom_filter(
        df, count_duplicate_keys(df, keys), keys
    )
    indexed_df = candidates_df.withColumn("_offered", F.monotonically_increasing_id())
    return unique_df.union(
        keep_first(indexed_df, keys, [*order, "_offered"]).drop(
            "_offered", "ignored_rows"
        )
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order``, counting dropped duplicates in ``ignored_rows``."""
    return _deduplicate(df, keys, order, first=False)


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], first: bool
) -> DataFrame:
    sort_key = F.struct(*order)
    value_cols = [column for column in df.columns if column not in (*keys, *order)]
    if value_cols:
        selected_row = (F.min_by if first else F.max_by)(
            F.struct(*order, *value_cols), sort_key
        )
    else:
        selected_row = (F.min if first else F.max)(sort_key)
    deduplicated_df = df.groupBy(*keys).agg(
        selected_row.alias("_row"), F.expr("count(*) - 1 AS ignored_rows")
    )
    output_cols = [
        name if name in keys else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return deduplicated_df.select(*output_cols, "ignored_rows")
