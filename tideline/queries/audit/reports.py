"""Audit reports over the snapshot's two-week maintenance log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tideline.audit import failures, reconciling, runs
from tideline.audit.terms import SERVER_EXPORT_STEP
from tideline.plans.policy import start_of_day
from tideline.queries.arcade import NOW
from tideline.sources.catalog import Catalog
from tideline.sources.tables import read_table

FIRST_DAY = NOW.date() - timedelta(days=14)
LAST_DAY = NOW.date() - timedelta(days=1)

# Hold out the last four days of the log from training and use them for prediction.
TRAINING_CUTOFF = start_of_day(NOW) - timedelta(days=4)


def _read_maintenance_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "maintenance_log")


def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct each run from its logged steps, with its duration, work done and outcome."""
    return runs.build_run_history(_read_maintenance_log(spark, sf_dir))


def missed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the date ranges in which an active policy had no completed run."""
    policies = Catalog.at(spark, sf_dir).policies
    return runs.find_missed_runs(
        _read_maintenance_log(spark, sf_dir), policies, FIRST_DAY, LAST_DAY
    )


def maintenance_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate purges, boundary changes, reclaimed storage and errors by database and week, with subtotals."""
    return runs.compute_maintenance_totals(_read_maintenance_log(spark, sf_dir))


def approx_step_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the duration of each step type, to help schedule slow steps in a maintenance window."""
    return runs.compute_step_durations(_read_maintenance_log(spark, sf_dir))


def parse_error_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the XML error events into typed columns, tracking malformed events."""
    return failures.error_events(_read_maintenance_log(spark, sf_dir))


def failed_functions_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the partition functions whose maintenance failed, by database and day."""
    return failures.summarize_failed_functions(_read_maintenance_log(spark, sf_dir))


def boundary_failure_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the failure probability of each recent merge and split, so that risky ones can be deferred."""
    return failures.boundary_failure_risk(
        _read_maintenance_log(spark, sf_dir), TRAINING_CUTOFF
    )


def purges_without_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find possible data loss: purges that ran without the prior export their policy requires."""
    policies = Catalog.at(spark, sf_dir).policies
    return reconciling.find_purges_without_archive(
        _read_maintenance_log(spark, sf_dir), policies, [SERVER_EXPORT_STEP]
    )


def unapplied_boundary_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find merges and splits that were logged but are not reflected in the catalog."""
    return reconciling.find_unapplied_boundary_changes(
        _read_maintenance_log(spark, sf_dir), Catalog.at(spark, sf_dir)
    )
