"""Test each built-in query against its reference SQL on a snapshot with dirty data."""

from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from statistics import fmean
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.roughen import write_dirty_dataset
from tests.support import assert_same_rows, connect_duckdb, get_executed_plan
from tideline.queries.definitions import load_sql_definition
from tideline.queries.index import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def snapshot(data_dir, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    write_dirty_dataset(data_dir / "sf0.01", snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="module")
def run(spark, snapshot, request):
    """Yield a function that returns a query's result as an Arrow table.

    Small jobs leave most cores idle, so the selected queries run concurrently in a thread pool.
    """

    def execute_query(name):
        df = QUERIES[name](spark, snapshot)
        result = df.toArrow()
        for forbidden_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert forbidden_operator not in get_executed_plan(df)
        return result

    selected = [
        test
        for test in request.session.items
        if test.function is test_query_equals_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(execute_query, name)
        for name in (test.callspec.params["name"] for test in selected)
    }
    yield lambda name: (
        futures.pop(name).result() if name in futures else execute_query(name)
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sql(snapshot):
    connection = connect_duckdb(snapshot)
    return lambda name, sql_file=None: connection.sql(
        load_sql_definition(QUERIES[name], sql_file)
    ).to_arrow_table()


@pytest.fixture(scope="module")
def run_partly_fixed(run, sql):
    """Compare the columns covered by the reference SQL and return the full rows for further assertions."""

    def run_and_compare(name, sql_file):
        actual, expected = run(name), sql(name, sql_file)
        assert_same_rows(actual.select(expected.schema.names), expected)
        return actual.to_pylist()

    return run_and_compare


def assert_quantile(value, sorted_values, quantile, tolerance):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert upper_rank > lower_rank
    assert lower_rank <= (quantile + tolerance) * len(sorted_values) + 1
    assert upper_rank >= (quantile - tolerance) * len(sorted_values) - 1


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_sql_definition(query)]
)
def test_query_equals_its_sql(name, run, sql):
    expected = sql(name)
    assert expected.num_rows
    assert_same_rows(run(name), expected)


@pytest.mark.parametrize(
    "scale, orders", [("sf0.001", 445), ("sf0.01", 4331), ("sf0.1", 43603)]
)
def test_orders_expire_by_monthly_partition(spark, data_dir, scale, orders):
    partitions = QUERIES["expiring_order_partitions"](
        spark, str(data_dir / scale)
    ).collect()
    expired_counts = [row.row_count for row in partitions if row.is_expired]
    assert (len(partitions), len(expired_counts), sum(expired_counts)) == (
        82,
        24,
        orders,
    )


def test_purge_and_move_counts_per_time_unit(spark, data_dir):
    plans = QUERIES["plan_mixed_unit_policies"](
        spark, str(data_dir / "sf0.01")
    ).collect()
    assert {row.unit_name: (row.rows_to_purge, row.rows_to_move) for row in plans} == {
        "YEAR": (2286, 0),
        "QUARTER": (3966, 0),
        "WEEK": (4339, 0),
        "DAY": (4668, 0),
        "HOUR": (9309, 127),
    }


def test_write_partitioned(run_partly_fixed):
    assert all(
        row["file_count"] >= 1
        for row in run_partly_fixed("write_partitioned", "partition_contents")
    )


def test_compact_partitions(run_partly_fixed):
    for row in run_partly_fixed("compact_partitions", "loads_per_partition"):
        assert row["files_before"] >= row["load_count"]
        assert row["files_after"] == (
            1 if row["was_compacted"] else row["files_before"]
        )


def test_stored_partition_size(run_partly_fixed):
    for row in run_partly_fixed("stored_partition_size", "last_completed_partitions"):
        assert (row["size_bytes"] == 0) == (row["row_count"] == 0)
        assert row["size_mb"] == row["size_bytes"] // 2**20 + 64


def test_choose_partition_compression(run_partly_fixed):
    rows = run_partly_fixed("choose_partition_compression", "closed_partition_rows")
    assert any(row["is_rewritten"] for row in rows)
    for row in rows:
        assert (
            row["is_rewritten"]
            == (row["codec_after"] != row["codec_before"])
            == (row["size_saving"] >= 0.1)
        )
        assert row["read_cost_ratio"] <= 1.1


def test_switch_export_purge(run_partly_fixed):
    rows = run_partly_fixed("switch_export_purge", "staged_purge_steps")
    step_order = ["Start", "SWITCH", "ARCHIVE", "TRUNCATE", "End"]
    rows.sort(key=lambda row: step_order.index(row["step_name"].split()[0]))
    timestamps = [row["logged_at"] for row in rows]
    assert timestamps == sorted(timestamps)


def test_free_expired_storage(run_partly_fixed):
    for row in run_partly_fixed("free_expired_storage", "rows_after_a_month"):
        assert (
            0
            < row["bytes_planned"]
            == row["bytes_before"] - row["bytes_after"]
            < row["bytes_before"]
        )
        assert row["freed_mb"] == row["bytes_planned"] // 2**20


def test_maintain_during_loads(run_partly_fixed):
    for row in run_partly_fixed("maintain_during_loads", "partition_ledger"):
        if row["partition_number"] == 1:
            assert row["fewest_seen"] is row["most_seen"] is None
        else:
            assert (
                row["rows_given"]
                <= row["fewest_seen"]
                <= row["most_seen"]
                <= row["rows_live"]
            )


def test_maintain_all_policies(run_partly_fixed):
    rows = run_partly_fixed("maintain_all_policies", "arcade_policy_outcomes")
    assert all(
        (row["error_text"] is not None) == (row["status"] == "failed") for row in rows
    )


def test_approx_partition_cardinality(run, sql):
    name = "approx_partition_cardinality"
    estimates = run(name).sort_by("partition_number").to_pylist()
    expected_rows = (
        sql(name, "true_partition_cardinality").sort_by("partition_number").to_pylist()
    )
    for estimate, expected in zip(estimates, expected_rows, strict=True):
        assert all(
            estimate[column] == expected[column]
            for column in ("partition_number", "row_count")
        )
        for metric in ("players", "wagers"):
            assert abs(estimate[f"approx_{metric}"] - expected[metric]) <= max(
                3, 0.05 * expected[metric]
            )


def test_approx_balanced_boundaries(run, snapshot):
    timestamps = connect_duckdb(snapshot).sql(
        "SELECT placed_at FROM wagers WHERE placed_at IS NOT NULL"
    )
    sorted_keys = sorted(placed_at for (placed_at,) in timestamps.fetchall())
    rows = run("approx_balanced_boundaries").sort_by("boundary_no").to_pylist()
    assert [(row["boundary_no"], row["keyed_rows"]) for row in rows] == [
        (n, len(sorted_keys)) for n in range(1, 32)
    ]
    for row in rows:
        assert_quantile(row["boundary"], sorted_keys, row["boundary_no"] / 32, 0.001)


def test_approx_arrival_delay(run, sql):
    weeks = run("approx_arrival_delay").sort_by("week_start").to_pylist()
    expected_rows = (
        sql("approx_arrival_delay", "all_arrival_delays")
        .sort_by("week_start")
        .to_pylist()
    )
    for week, expected in zip(weeks, expected_rows, strict=True):
        delays = expected.pop("delays")
        assert (
            week.items()
            >= (
                expected | {"row_count": len(delays), "max_seconds": delays[-1]}
            ).items()
        )
        for percentile in (50, 95, 99):
            assert_quantile(
                week[f"p{percentile}_seconds"], delays, percentile / 100, 0.002
            )


def test_approx_step_durations(run, sql):
    steps = run("approx_step_durations").sort_by("step_name").to_pylist()
    expected_rows = (
        sql("approx_step_durations", "all_step_durations")
        .sort_by("step_name")
        .to_pylist()
    )
    for step, expected in zip(steps, expected_rows, strict=True):
        durations = expected.pop("durations")
        exact_stats = expected | {
            "step_count": len(durations),
            "total_ms": sum(durations),
            "max_ms": durations[-1],
        }
        assert step.items() >= exact_stats.items()
        for percentile in (50, 95):
            assert_quantile(
                step[f"p{percentile}_ms"], durations, percentile / 100, 0.005
            )


def test_failure_risk_is_comparable_to_hourly_baseline_on_short_log(run, sql):
    name = "boundary_failure_risk"
    predictions = run(name)
    baseline = sql(name, "hourly_failure_rates")
    assert_same_rows(
        predictions.drop_columns("risk"), baseline.drop_columns("baseline")
    )
    assert all(0 <= risk <= 1 for risk in predictions["risk"].to_pylist())
    assert squared_error(predictions, "risk") <= 0.002 + 1.05 * squared_error(
        baseline, "baseline"
    )
    assert predictions.sort_by("log_id") == run(name).sort_by("log_id")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_failure_risk_stays_within_error_bound_on_small_logs(spark, data_dir, scale):
    query = QUERIES["boundary_failure_risk"]
    path = str(data_dir / scale)
    baseline = (
        connect_duckdb(path)
        .sql(load_sql_definition(query, "hourly_failure_rates"))
        .to_arrow_table()
    )
    assert squared_error(
        query(spark, path).toArrow(), "risk"
    ) <= 0.002 + 1.05 * squared_error(baseline, "baseline")


def test_failure_risk_outperforms_hourly_baseline_on_long_log(spark, data_dir):
    query = QUERIES["boundary_failure_risk"]
    path = str(data_dir / "sf0.1")
    baseline = (
        connect_duckdb(path)
        .sql(load_sql_definition(query, "hourly_failure_rates"))
        .to_arrow_table()
    )
    assert squared_error(query(spark, path).toArrow(), "risk") < squared_error(
        baseline, "baseline"
    )


def squared_error(attempts, prediction_col):
    return fmean(
        (row[prediction_col] - row["has_failed"]) ** 2 for row in attempts.to_pylist()
    )


def test_parse_error_events(run, snapshot):
    parsers = {
        "EventTime": datetime.fromisoformat,
        "ObjectName": str,
        "Number": int,
        "Message": str,
    }
    parsers |= {"Severity": int, "State": int, "Line": int}

    def parse_event(xml):
        try:
            document = minidom.parseString(xml)
        except ExpatError:
            return False, *[None] * len(parsers)
        fields = (
            (parse, document.getElementsByTagName(tag))
            for tag, parse in parsers.items()
        )
        return True, *(
            parse(nodes[0].firstChild.data.strip()) if nodes else None
            for parse, nodes in fields
        )

    log_rows = (
        connect_duckdb(snapshot)
        .sql("SELECT log_id, step_name, error_xml FROM maintenance_log")
        .fetchall()
    )
    expected = {
        (log_id, step, *parse_event(xml))
        for log_id, step, xml in log_rows
        if xml is not None
    }
    assert {
        tuple(row.values()) for row in run("parse_error_events").to_pylist()
    } == expected


def test_storage_by_state_expired_counts_match_scheduled_purge(run, sql):
    report = run("storage_by_state").to_pylist()
    counters = sql("stored_catalog_counters").to_pylist()
    assert sum(row["row_count"] for row in report) == sum(
        row["row_count"] for row in counters
    )
    assert {row["state"] for row in report} == {"kept", "expired"}
    for outcome in sql("maintain_all_policies", "arcade_policy_outcomes").to_pylist():
        policy_rows = [
            row
            for row in report
            if row["function_name"] == outcome["function_name"].lower()
        ]
        assert sum(
            row["row_count"] for row in policy_rows if row["state"] == "expired"
        ) == (outcome["rows_purged"] or 0)
