"""Tests for partition row counts and estimates."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAILY_BOUNDARIES,
    NOW,
    POLICY,
    ROWS,
    at,
    bag,
    make_bets_df,
    column,
    day,
    store_test_family,
)
from tideline import KeyedTable, append
from tideline.errors import InvalidSetup
from tideline.operators import census, estimates, retention
from tideline.operators.switching import truncate_partitions
from tideline.plans.slide import Slide
from tideline.session import create_small_df

CUTOFF = POLICY.cutoff(NOW)


@pytest.fixture
def tables(spark):
    return [
        KeyedTable(name, make_bets_df(spark, rows), "at") for name, rows in ROWS.items()
    ]


def make_key_only_table(spark, keys):
    return KeyedTable("t", create_small_df(spark, zip(keys), "k timestamp_ntz"), "k")


def test_overdue_row_is_retained_until_its_partition_expires(tables):
    classified_df = retention.apply_retention(
        tables[0], DAILY_BOUNDARIES, CUTOFF
    ).orderBy("id")
    assert (
        column(classified_df, "verdict") == ["expired"] * 4 + ["overdue"] + ["kept"] * 3
    )


def test_window_stats_reports_tail_middle_and_head(tables):
    assert bag(
        census.window_stats(tables, Slide(DAILY_BOUNDARIES, POLICY, NOW))
    ) == bag(
        [
            ("tail", 4, 5, False, 4, 2),
            ("middle", 6, None, None, 2, 1),
            ("head", 2, 4, False, 2, 1),
        ]
    )


def test_family_stats_requires_at_least_one_table():
    with pytest.raises(InvalidSetup, match="no tables"):
        census.family_stats([], DAILY_BOUNDARIES)


def test_only_retained_child_rows_count_as_orphans(spark, tables):
    child_rows = [
        (8, day(2), ""),
        (9, None, ""),
        (9, day(6), ""),
        (9, day(6), ""),
        (10, day(7), ""),
        (None, day(7), ""),
    ]
    parents_df = retention.find_orphaning_parents(
        tables[1],
        KeyedTable("children", make_bets_df(spark, child_rows), "at"),
        "id",
        DAILY_BOUNDARIES,
        CUTOFF,
        F.count("*"),
    )
    assert bag(parents_df) == bag([(9, day(3), "b", 2)])


def test_incremental_totals_reflect_appends_and_truncates(spark, warehouse):
    family = store_test_family(warehouse, {"bets": ROWS["bets"]})
    totals = census.IncrementalTotals(family, "id")
    assert totals.read() == (8, 30)
    append(family, "bets", make_bets_df(spark, [(None, day(5), ""), (100, day(9), "")]))
    assert totals.read() == (10, 130)
    truncate_partitions(family, DAILY_BOUNDARIES.numbers)
    assert totals.read() == (0, None)


def test_sketches_remain_valid_after_window_slides(spark):
    rows = [*ROWS["bets"], (5, day(10), "in a second partition")]
    sketches_df = estimates.sketch_partitions(
        KeyedTable("bets", make_bets_df(spark, rows), "at"), DAILY_BOUNDARIES, ["id"]
    )
    for boundaries in (DAILY_BOUNDARIES, Slide(DAILY_BOUNDARIES, POLICY, NOW).outcome):
        estimated = bag(
            estimates.estimate_distinct(sketches_df, boundaries, CUTOFF, {"ids": "id"})
        )
        assert {(0, 5, 4), (boundaries.number_of(day(9)), 1, 1)} < set(estimated)


def test_arrival_delays_exclude_future_dated_rows(spark):
    rows = [
        (day(7), day(8)),
        (day(13, 23), at("2024-01-13 23:00:01.9")),
        (day(9), day(8)),
        (None, day(8)),
    ]
    table = KeyedTable(
        "t", create_small_df(spark, rows, "k timestamp_ntz, arrived timestamp_ntz"), "k"
    )
    assert bag(estimates.arrival_delays(table, "arrived")) == bag(
        [(date(2024, 1, 7), 2, 1, 86400, 1, 86400, 86400)]
    )


def test_balanced_boundaries_are_existing_key_values(spark):
    max_timestamp = at("9999-12-31 23:59:59.999999")
    for keys, expected in [
        ([None], []),
        ([day(1), max_timestamp, max_timestamp, None], [max_timestamp]),
    ]:
        assert (
            estimates.balanced_boundaries(make_key_only_table(spark, keys), 2)
            .toArrow()["boundary"]
            .to_pylist()
            == expected
        )


def test_daily_forecast_matches_least_squares_fit(spark):
    counts = [max(0, 30 - n + 9 * (n % 7 == 2) - 30 * (n == 11)) for n in range(24)]
    keys = [
        day(1 + n, hours=23) for n, count in enumerate(counts) for _ in range(count)
    ] + [None, day(0), day(25)]
    forecast_df = estimates.forecast_daily_rows(
        [make_key_only_table(spark, keys)], date(2024, 1, 25), 24, 10
    ).orderBy("on_date")

    design_matrix = np.array(
        [[n, *(n % 7 == weekday for weekday in range(7))] for n in range(34)],
        dtype=float,
    )
    coefficients = np.linalg.lstsq(design_matrix[:24], counts)[0]
    assert column(forecast_df, "forecast_rows") == pytest.approx(
        np.maximum(design_matrix[24:] @ coefficients, 0)
    )
    assert set(column(forecast_df, "training_rows")) == {sum(counts)}


@pytest.mark.parametrize(
    "kind, keys",
    [
        (
            "timestamp_ntz",
            [
                at("1900-01-01 00:00:00.000001"),
                at("9999-12-31 23:59:59.997"),
                datetime.max,
            ],
        ),
        ("date", [date(1753, 1, 1), date(2024, 2, 29), date.max]),
        ("bigint", [-(2**62) - 1, 2**62 + 1, 2**62 + 3]),
    ],
)
def test_balanced_boundaries_preserve_extreme_key_values(spark, kind, keys):
    table = KeyedTable(
        "t", create_small_df(spark, zip([*keys, None] * 8), f"k {kind}"), "k"
    )
    assert (
        estimates.balanced_boundaries(table, 4).toArrow()["boundary"].to_pylist()
        == keys
    )
    assert (
        estimates.balanced_boundaries(
            table._replace(rows=table.rows.filter("k IS NULL")), 4
        ).collect()
        == []
    )
