from datetime import date

import pytest

from tests.support import at, bag, day, make_input_table
from tideline.audit import failures, runs
from tideline.errors import InvalidSetup
from tideline.functions.error_events import render_event


def make_log_df(spark, *entries):
    """Build a maintenance log for one partition function from (hours since start of day 1, step, error XML) tuples."""
    rows = [
        {
            "log_id": log_id,
            "insert_time": day(1, hours),
            "step_name": step,
            "error_xml": error_xml,
        }
        for log_id, (hours, step, error_xml) in enumerate(entries)
    ]
    return make_input_table(
        spark, "maintenance_log", rows, db_name="DB", function_name="pf"
    )


def test_runs_are_delimited_by_error_free_start_entries(spark):
    log_df = make_log_df(
        spark,
        (0, "End", None),
        (1, "Start", None),
        (1, "Start", "<Event/>"),
        (30, "End", None),
        (31, "End", None),
        (31, "Start", None),
        (31, "Start", None),
        (32, None, "<Event/>"),
    )
    history_df = runs.build_run_history(log_df).select(
        "start_log_id", "duration_ms", "step_count", "outcome"
    )
    assert bag(history_df) == bag(
        [
            (1, 29 * 3_600_000, 3, "with_errors"),
            (5, None, 1, "cut_off"),
            (6, None, 1, "failed"),
        ]
    )
    durations_df = runs.compute_step_durations(log_df).select(
        "step_name", "step_count", "total_ms"
    )
    assert bag(durations_df) == bag([("Start", 2, 3_600_000)])


def test_missed_runs_are_counted_from_policy_creation_date(spark):
    log_df = make_log_df(
        spark,
        (0, "End", None),
        (72, "End", None),
        (73, "End", None),
        (96, "End", "<Event/>"),
    )
    rows = [
        {"policy_id": 1, "function_name": "PF"},
        {"policy_id": 2, "insert_time": day(9)},
    ]
    policies_df = make_input_table(
        spark,
        "retention_policies",
        rows,
        db_name="db",
        function_name="new",
        insert_time=day(3, 9),
        is_active=True,
    )
    missed_df = runs.find_missed_runs(
        log_df, policies_df, date(2024, 1, 1), date(2024, 1, 6)
    )
    assert bag(missed_df) == bag(
        [
            (1, date(2024, 1, 3), date(2024, 1, 3), 1, False),
            (1, date(2024, 1, 5), date(2024, 1, 6), 2, True),
        ]
    )


def test_empty_log_returns_grand_total_row(spark):
    assert bag(runs.compute_maintenance_totals(make_log_df(spark))) == bag(
        [("all", None, None, *[0] * 7)]
    )


def test_failure_risk_does_not_leak_data_after_training_period(spark):
    base_entries = [
        (0, "MERGE", None),
        (0, "MERGE", "<Event/>"),
        (0.5, "MERGE", None),
        (24, "MERGE", None),
    ]
    for future_errors in ([], [(24, "MERGE", "<Event/>")]):
        risks_df = failures.boundary_failure_risk(
            make_log_df(spark, *base_entries, *future_errors), trained_until=day(2)
        )
        assert bag(risks_df) == bag([(3, "MERGE", bool(future_errors), 0.5)])


# Synthetic XML documents, both valid and invalid.
XML_EVENT_CASES = {
    "<Event><Error><Number> 7 </Number><Message> a &amp;\nß </Message></Error></Event>": (
        True,
        None,
        7,
        "a &\nß",
    ),
    "<?xml version='1.0'?><Event><EventTime>2024-03-10T02:30:00.1234567</EventTime></Event>": (
        True,
        at("2024-03-10 02:30:00.123456"),
        None,
        None,
    ),
    "<Event><Error><Number>1.0</Number><Message><![CDATA[<x>]]></Message></Error></Event>": (
        True,
        None,
        None,
        "<x>",
    ),
    "<Event><EventTime>2024-01-01</EventTime><Error><Message> </Message></Error></Event>": (
        True,
        None,
        None,
        None,
    ),
    "<Event><error><Number>1</Number></error><Number>2</Number></Event>": (
        True,
        None,
        None,
        None,
    ),
    **dict.fromkeys(
        [
            "",
            "<event/>",
            "<Event/>junk",
            "<Event/><Event/>",
            "<Event><Error><Number>1</Number>",
            "<Event>&x;</Event>",
        ],
        (False, None, None, None),
    ),
}


def test_parses_only_well_formed_events(spark):
    parsed_df = failures.error_events(
        make_log_df(spark, *((0, "BCP", xml) for xml in XML_EVENT_CASES))
    ).orderBy("log_id")
    fields_df = parsed_df.select(
        "is_parsed", "event_time", "error_number", "error_message"
    )
    assert [tuple(row) for row in fields_df.collect()] == list(XML_EVENT_CASES.values())


def test_a_rendered_event_can_be_read_back(spark):
    with pytest.raises(InvalidSetup) as exc_info:
        raise InvalidSetup("<a> & \x00")
    event = failures.error_events(
        make_log_df(spark, (0, None, render_event(exc_info.value, day(2))))
    ).first()
    assert event[3:7] == (
        day(2),
        "test_a_rendered_event_can_be_read_back",
        70001,
        "InvalidSetup: <a> & ?",
    )
    assert event.error_line == exc_info.tb.tb_lineno
