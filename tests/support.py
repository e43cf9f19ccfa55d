"""Test data builders and result comparison helpers."""

import math
import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb

from tideline import Boundaries, Catalog, KeyedTable, Policy, Unit, store_family
from tideline.session import create_small_df
from tideline.sources.tables import SCHEMAS

at = datetime.fromisoformat


def day(number, hours=0):
    """Return a datetime on the given day of January 2024, rolling over into later months as needed."""
    return datetime(2024, 1, 1) + timedelta(days=number - 1, hours=hours)


BETS_SCHEMA = "id bigint, at timestamp_ntz, note string"

# Partition n has day n as its upper boundary; partition 13 has no upper boundary.
DAILY_BOUNDARIES = Boundaries(day(number) for number in range(1, 13))

# At NOW the policy expires partitions 1 to 4, and adds boundaries on days 13 and 14.
NOW = day(10, hours=12)
POLICY = Policy("db", "pf", Unit.DAY, days_to_keep=5, partitions_ahead=4)

ROWS = {
    "bets": [
        (1, None, "no key"),
        (2, day(1), None),
        (2, day(1), None),
        (3, day(3, hours=23), ""),
        (4, day(4), "ends exactly at the cutoff"),
        (5, day(9), "größe\n"),
        (6, day(12, hours=1), "stays in its partition"),
        (7, day(13), "moves"),
    ],
    "visits": [
        (8, day(2), "a"),
        (9, day(3), "b"),
        (10, day(7), "c"),
        (11, day(40), "moves"),
    ],
}
EXPIRED_ROWS = {"bets": ROWS["bets"][:4], "visits": ROWS["visits"][:2]}
RETAINED_ROWS = {"bets": ROWS["bets"][4:], "visits": ROWS["visits"][2:]}


def make_bets_df(spark, rows):
    return create_small_df(spark, rows, BETS_SCHEMA)


def store_test_family(warehouse, rows=None, boundaries=DAILY_BOUNDARIES, function="pf"):
    tables = [
        KeyedTable(name, make_bets_df(warehouse.spark, table_rows), "at")
        for name, table_rows in (rows or ROWS).items()
    ]
    return store_family(warehouse.family_path("db", function), boundaries, tables)


def make_input_table(spark, name, rows, **defaults):
    """Build an input table from dicts. Missing columns fall back to ``defaults``, then to null."""
    schema = create_small_df(spark, [], SCHEMAS[name]).schema.toNullable()
    return create_small_df(
        spark,
        [[(defaults | row).get(col_name) for col_name in schema.names] for row in rows],
        schema,
    )


def make_catalog(spark, **tables):
    return Catalog(
        lambda name: (
            tables[name] if name in tables else make_input_table(spark, name, [])
        )
    )


def bag(rows):
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def column(df, name):
    return [row[name] for row in df.collect()]


def get_file_mtimes(path, pattern="*.parquet"):
    """Map each matching file to its modification time, so tests can check that no files changed."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob(pattern)
        if file.is_file()
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action):
    """Return the number of shuffle records written by the jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending") for field in expected.schema if field.type != "double"
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
