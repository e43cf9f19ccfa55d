"""Detect runs that did not finish within their deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.audit.terms import is_error, is_step, log_time_bucket
from tideline.operators.groups import max_before, with_window_measures, sum_before
from tideline.plans.steps import StepName
from tideline.sources.catalog import FUNCTION_KEY_COLUMNS, lowercase_name_columns


def extract_run_signals(log: DataFrame) -> DataFrame:
    """Project the log to the keys, timestamp and start/end/error flags used for deadline checks."""
    return log.withColumns(lowercase_name_columns()).select(
        "log_id",
        *FUNCTION_KEY_COLUMNS,
        "insert_time",
        is_step(StepName.START).alias("is_start"),
        is_step(StepName.END).cast("int").alias("ends"),
        is_error().cast("int").alias("errors"),
    )


def find_unfinished_runs(signals_df: DataFrame, deadline: timedelta) -> DataFrame:
    """Return the Start rows with no End for the same function within ``deadline`` (inclusive).

    For each start, the function's running totals are sampled just before and just after that
    interval. Their difference counts the events inside it, which avoids a range self-join.
    """
    # ``side`` is 0 for the log row itself, -1 for a sample before ``moment`` and 1 for one after.
    timeline_df = (
        signals_df.withColumn("due", F.col("insert_time") + F.lit(deadline))
        .selectExpr(
            "*", "stack(3, insert_time, 0, insert_time, -1, due, 1) AS (moment, side)"
        )
        .filter("side = 0 OR is_start")
    )
    running_totals_df = with_window_measures(
        timeline_df,
        FUNCTION_KEY_COLUMNS,
        ["moment", "side"],
        log_time_bucket("moment"),
        ends=sum_before(F.expr("IF(side = 0, ends, 0)")),
        errors=sum_before(F.expr("IF(side = 0, errors, 0)")),
        last_seen=max_before(F.expr("IF(side = 0, insert_time, NULL)")),
    )
    return (
        running_totals_df.filter("side != 0")
        .groupBy(
            "log_id", *FUNCTION_KEY_COLUMNS, F.col("insert_time").alias("started_at")
        )
        .agg(
            F.expr("sum(side * errors) AS error_count"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("sum(side * ends) AS ends"),
        )
        .filter("ends = 0")
        .drop("ends")
    )
