"""Calendar operators: aggregation by period, period spines, gap detection and filling of missing days."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.names import storage_names
from tideline.functions.periods import (
    AnyUnit,
    Unit,
    add_units,
    ordinal_start,
    period_label,
    unit_ordinal,
    unit_start,
    units_between,
)
from tideline.sources.tables import KeyedTable

# Intervals that need a higher period number than this are rejected as invalid.
MAX_PERIOD_NO = 2000


def add_period_labels(table: KeyedTable, unit: AnyUnit) -> DataFrame:
    """Add each row's period ``label`` and the corresponding storage names, ``group_name`` and ``file_stem``."""
    labelled_df = table.rows.withColumn(
        "label", period_label(F.col(table.key).cast("timestamp_ntz"), unit)
    )
    return labelled_df.select("*", *storage_names(F.lit(table.name), F.col("label")))


def aggregate_by_period(
    table: KeyedTable, sums: Mapping[str, str], units: Iterable[Unit] = tuple(Unit)
) -> DataFrame:
    """Return the label, storage names, row count and named ``sums`` for each unit and period.

    Every period consists of whole hours, so rows are pre-aggregated by hour once and then rolled up to each unit.
    """
    key = F.col(table.key).cast("timestamp_ntz")
    hourly_df = (
        table.rows.filter(key.isNotNull())
        .groupBy(unit_ordinal(key, Unit.HOUR).alias("hour_no"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(sums[name]).alias(name) for name in sums),
        )
        .withColumn("hour_start", ordinal_start(F.col("hour_no"), Unit.HOUR))
    )
    exploded_df = hourly_df.withColumn(
        "unit_name", F.explode(F.lit([unit.name for unit in units]))
    )
    return (
        add_period_labels(
            KeyedTable(table.name, exploded_df, "hour_start"), F.col("unit_name")
        )
        .groupBy("unit_name", "label", "group_name", "file_stem")
        .agg(*(F.sum(name).alias(name) for name in ["row_count", *sums]))
    )


class SpineResult(NamedTuple):
    periods: DataFrame
    rejected: DataFrame


def period_spine(
    df: DataFrame, start: str, end: str, units: Iterable[Unit]
) -> SpineResult:
    """Explode each row's interval into periods of each unit, numbered from the interval start.

    Period 0 is always emitted; later periods only if they start before the interval ends. ``period_end`` is the
    next calendar unit boundary. Intervals that exceed ``MAX_PERIOD_NO`` go to ``rejected`` for that unit.
    """
    start_col = F.col(start)
    end_col = F.col(end)
    unit_col = F.col("unit_name")

    def build_period_range(unit: Unit) -> Column:
        units_crossed = units_between(start_col, end_col, unit)
        # Only the period that starts in the same calendar unit as the end can fall outside the interval.
        last_no = units_crossed - (
            add_units(start_col, units_crossed, unit) >= end_col
        ).cast("int")
        last_period_no = F.greatest(last_no.cast("int"), F.lit(0)).alias(
            "last_period_no"
        )
        return F.struct(F.lit(unit.name).alias("unit_name"), last_period_no)

    ranges_df = df.select("*", F.inline(F.array(*map(build_period_range, units))))
    is_within_limit = F.col("last_period_no") <= MAX_PERIOD_NO
    periods_df = (
        ranges_df.filter(is_within_limit)
        .withColumn("period_no", F.explode(F.sequence(F.lit(0), "last_period_no")))
        .withColumn("period_start", add_units(start_col, F.col("period_no"), unit_col))
        .withColumn("period_end", unit_start(F.col("period_start"), unit_col, ahead=1))
    )
    return SpineResult(
        periods_df.drop("last_period_no"), ranges_df.filter(~is_within_limit)
    )


def find_period_gaps(
    df: DataFrame, group_cols: Sequence[str], timestamp_col: Column, unit: Unit
) -> DataFrame:
    """Return each pair of successive non-empty periods in a group that are more than one unit apart.

    Each group is first deduplicated to its distinct periods, so the calendar bounds the window partition size.
    """
    periods_df = df.select(
        *group_cols, unit_ordinal(timestamp_col, unit).alias("period")
    ).distinct()
    next_period = F.lead("period").over(
        Window.partitionBy(*group_cols).orderBy("period")
    )
    return (
        periods_df.withColumn("following", next_period)
        .filter("following - period > 1")
        .select(
            *group_cols,
            ordinal_start(F.col("period"), unit).alias("period_start"),
            ordinal_start(F.col("following"), unit).alias("next_period"),
            F.expr("following - period AS units_apart"),
        )
    )


def fill_missing_days(
    df: DataFrame,
    group_cols: Sequence[str],
    timestamp_col: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Return daily totals from each group's first date through its last, filling missing days with zeros.

    ``idle_days`` counts the days since the group's most recent date with rows. Each such date is exploded
    into itself and the idle days that follow it, which avoids a join with a calendar table.
    """
    daily_df = (
        df.filter(F.col(timestamp_col).isNotNull())
        .groupBy(*group_cols, F.to_date(timestamp_col).alias("active_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(sums[name]).alias(name) for name in sums),
        )
    )
    next_date = F.lead("active_date").over(
        Window.partitionBy(*group_cols).orderBy("active_date")
    )
    spans_df = daily_df.withColumn(
        "days", F.coalesce(F.datediff(next_date, "active_date"), F.lit(1))
    )
    is_active = F.col("idle_days") == 0
    return spans_df.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS idle_days"
    ).select(
        *group_cols,
        F.expr("date_add(active_date, idle_days) AS on_date"),
        *(
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in ["row_count", *sums]
        ),
        "idle_days",
    )
