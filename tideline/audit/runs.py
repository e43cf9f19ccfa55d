"""Reconstruct runs from the audit log: outcomes, step durations, missed runs and totals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.audit.terms import (
    SERVER_FILE_REMOVAL_STEP,
    with_log_window_measures,
    is_error,
    is_step,
)
from tideline.functions.periods import date_literal, elapsed_ticks, week_start
from tideline.operators.estimates import quantile_aggregates
from tideline.operators.groups import next_row, sum_before
from tideline.plans.steps import PURGE_STEPS, StepName
from tideline.sources.catalog import FUNCTION_KEY_COLUMNS, lowercase_name_columns

MILLISECOND = timedelta(milliseconds=1)


def _assign_run_numbers(log: DataFrame) -> DataFrame:
    """Add a per-function ``run_no`` and the ``next`` row, dropping rows before the first Start."""
    flags = {
        "starts": is_step(StepName.START).cast("int"),
        "is_end": is_step(StepName.END),
        "is_error": is_error(),
    }
    windowed_df = with_log_window_measures(
        log.withColumns(flags),
        earlier_starts=sum_before(F.col("starts")),
        next=next_row("insert_time", "starts"),
    )
    return windowed_df.withColumn("run_no", F.expr("earlier_starts + starts")).filter(
        "run_no > 0"
    )


def build_run_history(log: DataFrame) -> DataFrame:
    """Return one row per run with its duration, step and error counts, and ``outcome``."""
    runs_df = (
        _assign_run_numbers(log)
        .groupBy(*FUNCTION_KEY_COLUMNS, "run_no")
        .agg(
            F.expr("min(IF(starts = 1, log_id, NULL)) AS start_log_id"),
            F.expr("min(insert_time) AS started_at"),
            F.expr("min(IF(is_end, insert_time, NULL)) AS ended_at"),
            F.expr("count_if(NOT is_error) AS step_count"),
            F.expr("count_if(is_error) AS error_count"),
        )
    )
    outcome_sql = """CASE WHEN ended_at IS NULL THEN IF(error_count > 0, 'failed', 'cut_off')
                      ELSE IF(error_count > 0, 'with_errors', 'clean') END"""
    return runs_df.select(
        "start_log_id",
        *FUNCTION_KEY_COLUMNS,
        "started_at",
        "ended_at",
        elapsed_ticks(F.col("started_at"), F.col("ended_at"), MILLISECOND).alias(
            "duration_ms"
        ),
        "step_count",
        "error_count",
        F.expr(outcome_sql).alias("outcome"),
    )


def compute_step_durations(log: DataFrame) -> DataFrame:
    """Compute duration statistics per step name. A step lasts until the next row of its run."""
    steps_df = _assign_run_numbers(log).filter(
        "NOT is_error AND NOT is_end AND step_name IS NOT NULL AND next.starts = 0"
    )
    duration = elapsed_ticks(
        F.col("insert_time"), F.col("next.insert_time"), MILLISECOND
    )
    return (
        steps_df.withColumn("duration", duration)
        .groupBy("step_name")
        .agg(
            F.expr("count(*) AS step_count"),
            F.expr("sum(duration) AS total_ms"),
            F.expr("max(duration) AS max_ms"),
            *quantile_aggregates("duration", [50, 95], "ms"),
        )
    )


def find_missed_runs(
    log: DataFrame, policies_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the date ranges in which an active policy completed no run.

    Covers ``start_date`` through ``end_date``. Each function is aggregated to its set of completion
    dates, at most one per day of that period; the missed ranges are the gaps between them.
    """
    range_start = date_literal(start_date)
    range_end = date_literal(end_date)
    insert_date = F.to_date("insert_time")
    completion_dates_df = (
        log.filter(is_step(StepName.END) & insert_date.between(range_start, range_end))
        .withColumns(lowercase_name_columns())
        .groupBy(*FUNCTION_KEY_COLUMNS)
        .agg(F.collect_set(insert_date).alias("served"))
    )
    effective_start = F.greatest(insert_date, range_start)
    completion_dates = F.filter(
        F.coalesce("served", F.array()), lambda day: day >= effective_start
    )
    gap_bounds = F.concat(
        F.array(F.date_sub(effective_start, 1), F.date_add(range_end, 1)),
        completion_dates,
    )
    return (
        policies_df.filter(F.col("is_active") & (insert_date <= range_end))
        .withColumns(lowercase_name_columns())
        .join(completion_dates_df, FUNCTION_KEY_COLUMNS, "left")
        .select("policy_id", F.sort_array(gap_bounds).alias("posts"))
        .selectExpr("policy_id", "posts", "posexplode(posts)")
        .selectExpr(
            "policy_id", "col + 1 AS first_date", "get(posts, pos + 1) - 1 AS last_date"
        )
        .filter("first_date <= last_date")
        .withColumn("day_count", F.datediff("last_date", "first_date") + 1)
        .withColumn("is_ongoing", F.col("last_date") == range_end)
    )


def compute_maintenance_totals(log: DataFrame) -> DataFrame:
    """Aggregate maintenance activity and errors per database and week, per database, and overall."""
    metrics = {
        "run_count": F.count_if(is_step(StepName.START)),
        "purge_count": F.count_if(is_step(*PURGE_STEPS)),
        "merge_count": F.count_if(is_step(StepName.MERGE)),
        "split_count": F.count_if(is_step(StepName.SPLIT)),
        "error_count": F.count_if(is_error()),
        "rows_purged": F.sum(F.when(is_step(*PURGE_STEPS), F.col("row_total"))),
        "freed_mb": F.sum(
            F.when(
                is_step(SERVER_FILE_REMOVAL_STEP, StepName.RECLAIM), F.col("size_mb")
            )
        ),
    }
    weekly_df = log.groupBy(
        F.lower("db_name").alias("db_name"),
        week_start(F.col("insert_time")).alias("week_start"),
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    totals = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]
    grouped = weekly_df.groupingSets(
        [["db_name", "week_start"], ["db_name"]], "db_name", "week_start"
    )
    subtotals_df = grouped.agg(
        F.expr("IF(grouping_id() = 0, 'week', 'database') AS level_name"), *totals
    )
    # Aggregate separately because a rollup would omit the grand total for an empty log.
    grand_total_df = weekly_df.agg(F.lit("all").alias("level_name"), *totals)
    combined_df = subtotals_df.unionByName(grand_total_df, allowMissingColumns=True)
    return combined_df.select("level_name", "db_name", "week_start", *metrics)
