"""Estimates from mergeable sketches and aggregates: distinct counts, quantiles and daily row count forecasts."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.periods import (
    UNIX_EPOCH,
    date_literal,
    elapsed_ticks,
    time_literal,
    week_start,
)
from tideline.functions.time_keys import KeyClass
from tideline.operators.groups import union_with_label
from tideline.sources.tables import KeyedTable

# 2^14 HLL buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# KLL sketch sizes for one group and for a whole table, with rank errors of 0.04% and 0.01% respectively.
GROUP_SKETCH_SIZE = 8192
TABLE_SKETCH_SIZE = 32_768

# Number of tasks whose sketches are merged together before the final merge.
MERGE_FAN_IN = 1024


def _merge_group_id() -> Column:
    return F.floor(F.spark_partition_id() / MERGE_FAN_IN)


def sketch_partitions(
    table: KeyedTable, boundaries: Boundaries, columns: Sequence[str]
) -> DataFrame:
    """Return ``lo``, ``row_count`` and an HLL sketch of each column for every non-empty partition.

    Rows are keyed by lower bound rather than partition number, so stored sketches stay valid after a slide.
    """
    sketches = [
        F.hll_sketch_agg(column, SKETCH_BITS).alias(column) for column in columns
    ]
    return (
        boundaries.place(table.rows, table.key)
        .groupBy(PARTITION, _merge_group_id())
        .agg(F.count("*").alias("row_count"), *sketches)
        .groupBy(PARTITION)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(F.hll_union_agg(name).alias(name) for name in columns),
        )
        .select(boundaries.lo(F.col(PARTITION)).alias("lo"), "row_count", *columns)
    )


def estimate_distinct(
    sketches_df: DataFrame,
    boundaries: Boundaries,
    cutoff: datetime,
    estimates: Mapping[str, str],
) -> DataFrame:
    """Estimate distinct counts per partition and, as partition 0, across all unexpired partitions."""
    is_retained = ~boundaries.holds("lo", boundaries.expired(cutoff))
    aggregates = [F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")] + [
        F.hll_sketch_estimate(F.hll_union_agg(column)).alias(name)
        for name, column in estimates.items()
    ]
    per_partition_df = sketches_df.groupBy(
        boundaries.route("lo").alias("partition_number")
    ).agg(*aggregates)
    retained_df = sketches_df.filter(is_retained).agg(
        F.lit(0).alias("partition_number"), *aggregates
    )
    return per_partition_df.unionByName(retained_df)


def balanced_boundaries(table: KeyedTable, partitions: int) -> DataFrame:
    """Return boundaries that split the table into the given number of roughly equal partitions.

    The sketch retains a random sample of exact keys, so every boundary is an actual key, to the microsecond.
    """
    key = F.col(table.key)
    key_type = table.rows.schema[table.key].dataType
    epoch = time_literal(UNIX_EPOCH)
    numeric_key, boundary = key, F.col("col")
    if KeyClass.of(key_type) is KeyClass.TIME:
        numeric_key = elapsed_ticks(
            epoch, key.cast("timestamp_ntz"), timedelta(microseconds=1)
        )
        boundary = F.timestamp_add("MICROSECOND", boundary, epoch)
    sketch_df = (
        table.rows.groupBy(_merge_group_id())
        .agg(
            F.kll_sketch_agg_bigint(numeric_key, TABLE_SKETCH_SIZE).alias("keys"),
            F.count(key).alias("keyed_rows"),
        )
        .agg(
            F.kll_merge_agg_bigint("keys", TABLE_SKETCH_SIZE).alias("keys"),
            F.sum("keyed_rows").alias("keyed_rows"),
        )
    )
    probabilities = F.lit([i / partitions for i in range(1, partitions)]).cast(
        "array<double>"
    )
    quantiles = F.when(
        F.col("keyed_rows") > 0, F.kll_sketch_get_quantile_bigint("keys", probabilities)
    )
    return sketch_df.select("keyed_rows", F.posexplode(quantiles)).select(
        F.expr("pos + 1 AS boundary_no"),
        boundary.cast(key_type).alias("boundary"),
        "keyed_rows",
    )


def quantile_aggregates(
    column: str, percentiles: Sequence[int], suffix: str
) -> list[Column]:
    """Return aggregates named ``p<percentile>_<suffix>`` that share one ``percentile_approx`` computation."""
    probabilities = F.expr(
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    quantiles = F.percentile_approx(column, probabilities, QUANTILE_ACCURACY)
    return [
        quantiles[i].alias(f"p{percentile}_{suffix}")
        for i, percentile in enumerate(percentiles)
    ]


def arrival_delays(table: KeyedTable, arrival: str) -> DataFrame:
    """Summarize arrival delays per event-time week, excluding rows whose event time is after their arrival."""
    event_time = F.col(table.key)
    arrival_time = F.col(arrival)
    delays_df = table.rows.filter(event_time <= arrival_time).select(
        week_start(event_time).alias("week_start"),
        (F.to_date(arrival_time) > F.to_date(event_time)).alias("is_next_day"),
        elapsed_ticks(event_time, arrival_time, timedelta(seconds=1)).alias("delay"),
    )
    merged_sketch = F.kll_merge_agg_bigint("delays", GROUP_SKETCH_SIZE)
    return (
        delays_df.groupBy("week_start", _merge_group_id())
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(is_next_day) AS next_day_rows"),
            F.expr("max(delay) AS max_seconds"),
            F.kll_sketch_agg_bigint("delay", GROUP_SKETCH_SIZE).alias("delays"),
        )
        .groupBy("week_start")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(next_day_rows) AS next_day_rows"),
            F.expr("max(max_seconds) AS max_seconds"),
            *(
                F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(p / 100)).alias(
                    f"p{p}_seconds"
                )
                for p in (50, 95, 99)
            ),
        )
    )


def forecast_daily_rows(
    tables: Sequence[KeyedTable], today: date, training_days: int, horizon_days: int
) -> DataFrame:
    """Forecast each table's daily row count from ``today`` onward, using the preceding days as training data.

    The model is a least-squares fit with a level per weekday and one shared trend. It has a closed-form
    solution: the trend is the within-weekday slope, and each level is that weekday's mean.
    """
    forecast_start = datetime.combine(today, time())
    days_df = tables[0].rows.sparkSession.range(
        -training_days, horizon_days, numPartitions=1
    )

    def count_daily_rows(table: KeyedTable) -> DataFrame:
        key = F.col(table.key)
        training_start = forecast_start - timedelta(days=training_days)
        training_df = table.rows.filter(
            (key >= time_literal(training_start)) & (key < time_literal(forecast_start))
        )
        offsets_df = training_df.select(
            F.datediff(key, date_literal(today)).alias("day"), F.lit(1).alias("n")
        )
        return (
            offsets_df.union(days_df.selectExpr("int(id)", "0"))
            .groupBy("day")
            .agg(F.expr("sum(n) AS n"))
        )

    x = F.expr("IF(day < 0, day, NULL)")
    y = F.expr("IF(day < 0, n, NULL)")
    by_weekday = Window.partitionBy("table_name", F.expr("pmod(day, 7)"))
    by_table = Window.partitionBy("table_name")
    # From here on there is one row per table and day.
    daily_df = (
        union_with_label({table.name: count_daily_rows(table) for table in tables})
        .repartition("table_name")
        .withColumns(
            {"centre": F.avg(x).over(by_weekday), "level": F.avg(y).over(by_weekday)}
        )
    )
    dx = x - F.col("centre")
    slope = F.try_divide(F.sum(dx * y).over(by_table), F.sum(dx * dx).over(by_table))
    fitted_df = daily_df.withColumns(
        {"slope": slope, "training_rows": F.sum(y).over(by_table)}
    )
    return fitted_df.filter("day >= 0").select(
        "table_name",
        F.date_add(date_literal(today), "day").alias("on_date"),
        F.expr(
            "greatest(level + coalesce(slope, 0) * (day - centre), 0) AS forecast_rows"
        ),
        "training_rows",
    )
