import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, bag, column
from tideline.errors import InvalidSetup
from tideline.functions.periods import (
    Unit,
    add_units,
    period_label,
    unit_ordinal,
    unit_start,
)
from tideline.operators.calendars import (
    fill_missing_days,
    find_period_gaps,
    period_spine,
)
from tideline.session import create_small_df


@given(st.sampled_from(Unit), st.datetimes(datetime(1753, 1, 1), datetime(9998, 1, 1)))
def test_timestamp_falls_within_its_period(unit, timestamp):
    start = unit.start(timestamp)
    end = unit.start(timestamp, ahead=1)
    assert start <= timestamp < end
    assert (
        unit.ordinal(start)
        == unit.ordinal(end - timedelta(microseconds=1))
        == unit.ordinal(end) - 1
    )


@pytest.mark.parametrize(
    "unit, start",
    [
        ("year", "2024-01-01"),
        ("Quarter", "2024-07-01"),
        ("MONTH", "2024-08-01"),
        ("week", "2024-08-11"),
        ("Day", "2024-08-17"),
        ("hour", "2024-08-17 23:00"),
    ],
)
def test_period_starts(unit, start):
    assert Unit.parse(unit).start(at("2024-08-17 23:59:59.999999")) == at(start)


@pytest.mark.parametrize("name", ["Daily", "", " DAY"])
def test_rejects_unknown_units(name):
    with pytest.raises(InvalidSetup):
        Unit.parse(name)


def test_monthly_series_does_not_drift_from_start_day():
    assert [ts.day for ts in Unit.MONTH.series(at("2024-01-31"), at("2024-04-01"))] == [
        31,
        29,
        31,
        30,
    ]


@pytest.mark.parametrize("unit", Unit)
def test_column_expressions_match_python_implementation(spark, unit):
    rng = random.Random(1)
    timestamps = [
        at("2024-03-10 02:30"),
        at("2024-11-03 01:30"),
        at("2024-01-31"),
        at("1753-01-08"),
    ]
    timestamps += [
        datetime(1890, 1, 1) + timedelta(seconds=rng.uniform(0, 7e9))
        for _ in range(200)
    ]
    df = create_small_df(
        spark, [(ts, unit.name) for ts in timestamps], "t timestamp_ntz, unit string"
    )
    expected = bag(
        (ts, unit.ordinal(ts), unit.start(ts, 2), unit.add(ts, 13)) for ts in timestamps
    )
    t = F.col("t")
    for unit_arg in (unit, F.col("unit")):
        actual_df = df.select(
            t,
            unit_ordinal(t, unit_arg),
            unit_start(t, unit_arg, 2),
            add_units(t, F.lit(13), unit_arg),
        )
        assert bag(actual_df) == expected


def test_period_labels(spark):
    cases = [
        (at("2024-01-06"), "WEEK", "2024_W01"),
        (at("2024-01-07"), "WEEK", "2024_W02"),
        (at("2023-01-01"), "WEEK", "2023_W01"),
        (at("2000-12-31"), "WEEK", "2000_W54"),
        (at("2024-03-10 02:30"), "HOUR", "2024_03_10_02"),
        (at("2024-03-10"), "DAY", "2024_03_10"),
        (at("2024-03-10"), "MONTH", "2024_03"),
        (at("2024-04-01"), "QUARTER", "2024_Q2"),
        (at("2024-12-31"), "YEAR", "2024"),
        (None, "YEAR", None),
        (at("2024-12-31"), "wk", None),
    ]
    df = create_small_df(spark, cases, "t timestamp_ntz, unit string, label string")
    assert bag(df.withColumn("label", period_label(F.col("t"), F.col("unit")))) == bag(
        cases
    )


def test_spine_always_includes_period_zero_and_excludes_end(spark):
    start = at("2024-01-31 10:00")
    ends = [
        None,
        start,
        at("2020-01-01"),
        at("2024-02-29 10:00"),
        at("2024-03-31 10:00:00.000001"),
    ]
    rows = [(n, start, end) for n, end in enumerate(ends)]
    df = create_small_df(spark, rows, "id int, a timestamp_ntz, b timestamp_ntz")
    periods_df = period_spine(df, "a", "b", [Unit.MONTH]).periods
    assert bag(periods_df.groupBy("id").count()) == bag(
        [(0, 1), (1, 1), (2, 1), (3, 1), (4, 3)]
    )
    last_period = periods_df.filter("period_no = 2").first()
    assert (last_period.period_start, last_period.period_end) == (
        at("2024-03-31 10:00"),
        at("2024-04-01"),
    )


def test_spine_rejects_interval_only_for_units_exceeding_period_limit(spark):
    start = at("2020-01-01")
    rows = [
        (1, start, start + timedelta(days=2001)),
        (2, start, start + timedelta(days=2001, seconds=1)),
    ]
    df = create_small_df(spark, rows, "id int, a timestamp_ntz, b timestamp_ntz")
    spine = period_spine(df, "a", "b", [Unit.DAY, Unit.YEAR])
    assert bag(spine.rejected.select("id", "unit_name")) == bag([(2, "DAY")])
    assert bag(spine.periods.groupBy("id", "unit_name").count()) == bag(
        [(1, "DAY", 2001), (1, "YEAR", 6), (2, "YEAR", 6)]
    )


def test_finds_period_gaps_within_each_group(spark):
    dates = ["2024-01-31", "2024-02-01", "2024-02-09", "2024-04-01"]
    rows = [(1, at(date)) for date in dates] + [(1, None), (2, at("2024-03-01"))]
    df = create_small_df(spark, rows, "id int, t timestamp_ntz")
    gaps_df = find_period_gaps(df, ["id"], F.col("t"), Unit.MONTH)
    assert bag(gaps_df) == bag([(1, at("2024-02-01"), at("2024-04-01"), 2)])


def test_fills_missing_days_with_zeros(spark):
    rows = [
        (1, at("2024-02-28 10:00"), 5),
        (1, at("2024-02-28"), 6),
        (1, at("2024-03-02"), 1),
        (1, None, 9),
    ]
    df = create_small_df(spark, rows, "id int, t timestamp_ntz, amount int")
    daily_df = fill_missing_days(df, ["id"], "t", {"total": "amount"}).orderBy(
        "on_date"
    )
    assert (column(daily_df, "total"), column(daily_df, "idle_days")) == (
        [11, 0, 0, 1],
        [0, 1, 2, 0],
    )
