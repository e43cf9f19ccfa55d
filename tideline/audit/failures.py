"""Audit log error analysis: event parsing, daily failure summaries and failure risk prediction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

from tideline.audit.terms import (
    BOUNDARY_STEPS,
    LOG_ORDER,
    with_log_window_measures,
    is_error,
    is_step,
)
from tideline.functions.error_events import FIELD_PATHS, extract_event_fields
from tideline.functions.parsing import TIME_PATTERN, DATE_PATTERN, parse_text
from tideline.functions.periods import time_literal
from tideline.operators.groups import skew_safe_join, next_row
from tideline.session import create_small_df
from tideline.sources.catalog import FUNCTION_KEY_COLUMNS, lowercase_name_columns
from tideline.sources.scratch import materialize

# Smoothing prior: a pseudo-count added to each database's observed and expected failures.
PRIOR_FAILURES = 5


def error_events(log: DataFrame) -> DataFrame:
    """Parse each error row's XML event into typed columns, all null when ``is_parsed`` is false."""
    event = F.col("event")
    fields = {name: event[name] for name in FIELD_PATHS}
    timestamp_pattern = rf"{DATE_PATTERN}T{TIME_PATTERN}(\.[0-9]+)?"
    fields["event_time"] = parse_text(
        fields["event_time"], TimestampNTZType(), timestamp_pattern
    )
    for name in ("error_number", "error_severity", "error_state", "error_line"):
        fields[name] = parse_text(fields[name], IntegerType())
    return (
        log.filter(is_error())
        .select(
            "log_id",
            "step_name",
            extract_event_fields(F.col("error_xml")).alias("event"),
        )
        .withColumns({"is_parsed": event.isNotNull(), **fields})
        .drop("event")
    )


def summarize_failed_functions(log: DataFrame) -> DataFrame:
    """Summarize failures per database and day, listing functions in order of first failure.

    Failed merges and splits are excluded because they are only deferred to a later run.
    """
    is_fatal = ~F.coalesce(F.col("step_name").isin(*BOUNDARY_STEPS), F.lit(False))
    function_failures_df = (
        log.filter(is_error() & is_fatal)
        .dropna(subset=FUNCTION_KEY_COLUMNS)
        .withColumns(lowercase_name_columns())
        .groupBy(*FUNCTION_KEY_COLUMNS, F.to_date("insert_time").alias("run_date"))
        .agg(F.expr("count(*) AS failures"), F.min(F.struct(*LOG_ORDER)).alias("first"))
    )
    return function_failures_df.groupBy("db_name", "run_date").agg(
        F.expr("sum(failures) AS failure_count"),
        F.expr("count(*) AS function_count"),
        F.expr(
            "listagg(function_name, ', ') WITHIN GROUP (ORDER BY first) AS failed_functions"
        ),
        F.expr("min(first.insert_time) AS first_failure"),
    )


def get_boundary_attempts(log: DataFrame) -> DataFrame:
    """Return all merge and split attempts, with ``failed_at`` set if the next row is that step's error."""
    flags = {"is_attempt": is_step(*BOUNDARY_STEPS), "is_error": is_error()}
    windowed_df = with_log_window_measures(
        log.withColumns(flags), next=next_row("step_name", "is_error", "insert_time")
    )
    return windowed_df.filter("is_attempt").selectExpr(
        "log_id",
        "insert_time",
        "db_name",
        "step_name",
        "hour(insert_time) AS hour",
        "IF(next.is_error AND next.step_name = step_name, next.insert_time, NULL) AS failed_at",
    )


def boundary_failure_risk(log: DataFrame, trained_until: datetime) -> DataFrame:
    """Predict the failure ``risk`` of each attempt from ``trained_until`` on, using earlier rows.

    The risk is the failure rate for that step and hour of day, multiplied by the database's ratio
    of observed to expected failures. The ratio is shrunk towards 1.
    """
    attempts_df = materialize(get_boundary_attempts(log), "attempts")
    cutoff = time_literal(trained_until)
    training_df = attempts_df.filter(F.col("insert_time") < cutoff)
    failure_count = F.count_if(F.col("failed_at") < cutoff)

    # Two steps x 24 hours: at most 48 rows are collected and broadcast.
    hourly_counts = (
        training_df.groupBy("step_name", "hour")
        .agg(failure_count, F.count("*"))
        .collect()
    )
    total_attempts = sum(count for *_, count in hourly_counts)
    overall_rate = (
        sum(failed for *_, failed, _ in hourly_counts) / total_attempts
        if total_attempts
        else 0.0
    )
    rates_df = create_small_df(
        log.sparkSession,
        [(step, hour, failed / count) for step, hour, failed, count in hourly_counts],
        "step_name string, hour int, rate double",
    )

    def with_failure_rate(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(rates_df), ["step_name", "hour"], "left").fillna(
            overall_rate, ["rate"]
        )

    # Decimal sums are order-independent, which keeps the risk scores deterministic.
    expected_failures = F.expr("double(sum(CAST(rate AS decimal(12, 9))))")
    factor = (failure_count + PRIOR_FAILURES) / (expected_failures + PRIOR_FAILURES)
    db_factors_df = (
        with_failure_rate(training_df).groupBy("db_name").agg(factor.alias("factor"))
    )
    scoring_df = with_failure_rate(attempts_df.filter(F.col("insert_time") >= cutoff))
    return skew_safe_join(scoring_df, db_factors_df, ["db_name"], "left").selectExpr(
        "log_id",
        "step_name",
        "failed_at IS NOT NULL AS has_failed",
        "least(rate * coalesce(factor, 1), 1) AS risk",
    )
