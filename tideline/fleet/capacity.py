"""Capacity planning from catalog statistics: latest partition sizes, forecasts and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.groups import (
    group_sum,
    skew_safe_join,
    with_window_measures,
    sum_before,
    with_group_totals,
)
from tideline.plans.policy import HEADROOM_MB
from tideline.sources.catalog import PAGES_PER_MB, Catalog

TABLE_PARTITION_KEY = ["table_id", "partition_number"]


def _aggregate_by_partition(counters: DataFrame) -> DataFrame:
    return counters.groupBy(*TABLE_PARTITION_KEY).agg(
        F.expr("sum(row_total) AS row_count"), F.expr("sum(in_row_pages) AS pages")
    )


def _filter_to_member_tables(df: DataFrame, catalog: Catalog) -> DataFrame:
    return df.join(catalog.members, "table_id", "left_semi")


def get_last_partition_sizes(catalog: Catalog) -> DataFrame:
    """Return each table's last completed partition and the initial size for its next partition.

    The highest non-empty partition is active; the one before it is the last completed, even if empty.
    """
    active_df = (
        catalog.base_sizes.filter("row_total > 0")
        .groupBy("table_id")
        .agg(F.expr("max(partition_number) AS active_partition"))
    )
    completed_df = _aggregate_by_partition(catalog.base_sizes).withColumn(
        "active_partition", F.col("partition_number") + 1
    )
    last_completed_df = active_df.join(
        completed_df, ["table_id", "active_partition"], "left"
    )
    return catalog.tables.join(last_completed_df, "table_id", "left").selectExpr(
        "table_id",
        "table_name",
        "active_partition",
        "partition_number",
        "coalesce(row_count, 0) AS row_count",
        f"coalesce(pages, 0) div {PAGES_PER_MB} + {HEADROOM_MB} AS size_mb",
    )


def forecast_partition_sizes(catalog: Catalog, min_points: int = 3) -> DataFrame:
    """Forecast each member table's next partition size by linear regression and a last-value baseline.

    The regression is fitted to the non-empty partitions before the active one.
    """
    non_empty_df = _aggregate_by_partition(catalog.base_sizes.filter("row_total > 0"))
    next_partition = F.expr("max(partition_number) + 1 AS next_partition")
    history_df = with_group_totals(non_empty_df, ["table_id"], next_partition).filter(
        "partition_number < next_partition - 1"
    )
    size_mb_sql = f"pages / {PAGES_PER_MB}"
    # With the next partition as the origin, the regression intercept is the forecast.
    forecast_sql = (
        f"greatest(regr_intercept({size_mb_sql}, partition_number - next_partition), 0)"
    )
    forecasts_df = history_df.groupBy("table_id").agg(
        F.expr("count(*) AS point_count"),
        F.expr("max(next_partition) AS next_partition"),
        F.expr(f"{forecast_sql} + {HEADROOM_MB} AS forecast_mb"),
        F.expr(f"max_by({size_mb_sql}, partition_number) + {HEADROOM_MB} AS last_mb"),
    )
    return _filter_to_member_tables(
        forecasts_df.filter(F.col("point_count") >= min_points), catalog
    )


def find_oversized_partitions(catalog: Catalog, factor: float = 4) -> DataFrame:
    """Return member table partitions whose row count exceeds ``factor`` times the table's median."""
    non_empty_df = _aggregate_by_partition(catalog.base_sizes).filter("row_count > 0")
    return (
        skew_safe_join(
            non_empty_df,
            _filter_to_member_tables(_median_row_count(non_empty_df), catalog),
            ["table_id"],
        )
        .filter(F.col("row_count") > factor * F.col("median_rows"))
        .selectExpr(
            *TABLE_PARTITION_KEY,
            "row_count",
            "median_rows",
            "row_count / median_rows AS times_median",
            "row_count / table_rows AS table_share",
        )
    )


def _median_row_count(partitions_df: DataFrame) -> DataFrame:
    """Compute the exact median by rank. Spark's ``median`` would buffer a table's values in one task."""
    frequencies_df = partitions_df.groupBy("table_id", "row_count").agg(
        F.expr("count(*) AS copies")
    )
    ranked_df = with_window_measures(
        frequencies_df,
        ["table_id"],
        ["row_count"],
        F.expr("floor(log2(row_count) * 4)"),
        below=sum_before(F.col("copies")),
        n=group_sum(F.col("copies")),
    )
    is_middle_rank = "below <= n div 2 AND below + copies > (n - 1) div 2"
    return ranked_df.groupBy("table_id").agg(
        F.expr(f"avg(IF({is_middle_rank}, row_count, NULL)) AS median_rows"),
        F.expr("sum(row_count * copies) AS table_rows"),
    )
