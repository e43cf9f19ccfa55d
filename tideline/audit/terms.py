"""Shared constants and expressions for querying the audit log.

Each step is logged before it is attempted, with a null ``error_xml``; a failure adds an error row
with ``error_xml`` set. A run is a non-error Start row and its function's rows up to the next one.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.periods import EPOCH, elapsed_ticks, time_literal
from tideline.operators.groups import WindowMeasure, with_window_measures
from tideline.plans.steps import StepName
from tideline.sources.catalog import FUNCTION_KEY_COLUMNS, lowercase_name_columns

# IDs are not chronological and timestamps can tie, so sort by time with the ID as a tiebreaker.
LOG_ORDER = ["insert_time", "log_id"]

BOUNDARY_STEPS = (StepName.MERGE, StepName.SPLIT)

# Steps found only in logs imported from a database server: an export and a data file removal.
SERVER_EXPORT_STEP = "BCP"
SERVER_FILE_REMOVAL_STEP = "REMOVE FILE"


def is_error() -> Column:
    return F.col("error_xml").isNotNull()


def is_step(*step_names: str) -> Column:
    """Return a predicate matching non-error rows of the given steps. Never evaluates to null."""
    quoted_names = ", ".join(f"'{name}'" for name in step_names)
    return F.expr(
        f"error_xml IS NULL AND step_name IS NOT NULL AND step_name IN ({quoted_names})"
    )


def log_time_bucket(timestamp_col: str) -> Column:
    """Return the one-minute bucket used to spread a high-volume function's rows across tasks."""
    return elapsed_ticks(
        time_literal(EPOCH), F.col(timestamp_col), timedelta(minutes=1)
    )


def with_log_window_measures(log: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Lowercase the name columns and add window measures over each function's rows in log order."""
    normalized_df = log.withColumns(lowercase_name_columns())
    return with_window_measures(
        normalized_df,
        FUNCTION_KEY_COLUMNS,
        LOG_ORDER,
        log_time_bucket("insert_time"),
        **measures,
    )
