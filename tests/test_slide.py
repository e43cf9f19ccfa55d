from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import DAILY_BOUNDARIES, NOW, POLICY, at, day
from tideline import Boundaries, Policy, Unit
from tideline.plans.slide import Slide
from tideline.plans.steps import list_steps

PLACEHOLDER = at("2100-01-01")


def make_slide(
    values, unit="DAY", days=5, ahead=3, now=day(30, hours=12.5), is_integer=False
):
    return Slide(
        Boundaries(values, is_integer), Policy("db", "pf", unit, days, ahead), now
    )


def test_partition_ending_exactly_at_cutoff_is_retained():
    assert Slide(DAILY_BOUNDARIES, POLICY, NOW).expired == [1, 2, 3, 4]
    assert DAILY_BOUNDARIES.upper(5) == POLICY.cutoff(NOW)


@pytest.mark.parametrize("expired, merges", [(0, 0), (1, 0), (3, 2)])
def test_latest_expired_boundary_is_never_merged(expired, merges):
    slide = make_slide([*map(day, range(1, expired + 1)), day(29)])
    assert slide.merges == [day(number) for number in range(1, merges + 1)]


@pytest.mark.parametrize(
    "head, ahead, due",
    [
        ([], 3, [32, 33]),
        ([], 0, []),
        ([day(31), PLACEHOLDER], 3, [32, 33]),
        ([PLACEHOLDER], 3, [32, 33]),
        ([day(31), day(32), PLACEHOLDER], 3, [33]),
        ([day(32)], 3, [33]),
        ([day(40)], 3, []),
        ([day(30, hours=12)], 2, [31.5, 32.5]),
    ],
)
def test_new_boundaries_continue_from_anchor_boundary(head, ahead, due):
    assert make_slide([day(30), *head], ahead=ahead).splits == [
        day(number) for number in due
    ]


def test_boundary_misclassified_as_placeholder_is_not_duplicated():
    slide = make_slide(
        [at(f"{year}-01-01") for year in (2025, 2026, 2027)], "YEAR", ahead=4
    )
    assert slide.splits == [at("2028-01-01")]


def test_hourly_retention_counts_from_midnight_and_integer_boundaries_keep_their_width():
    slide = make_slide(
        [7, 2024012823, 2024012900, 2024013009],
        "HOUR",
        days=1,
        ahead=0,
        is_integer=True,
    )
    assert slide.expired == [2]
    assert slide.splits == [2024013010, 2024013011, 2024013012]


def test_splits_are_deduplicated_when_unit_is_finer_than_key():
    assert make_slide([202401], ahead=5, is_integer=True).splits == [202402]


def test_boundary_gaps_and_count_mismatches_only_produce_warnings():
    slide = make_slide(
        [at("2023-01-01"), at("2023-01-31"), at("2023-02-01"), at("2023-04-01")],
        "MONTH",
        ahead=0,
    )
    assert slide.remarks() == [
        "gap in the tail from 2023-01-01 00:00:00 to 2023-01-31 00:00:00",
        "gap in the tail from 2023-02-01 00:00:00 to 2023-04-01 00:00:00",
        "4 boundaries in the tail, against 5",
    ]


def test_steps_follow_policy_flags():
    def get_step_names(**policy_flags):
        slide = Slide(
            Boundaries([day(1), day(2), day(13)]), replace(POLICY, **policy_flags), NOW
        )
        return ", ".join(
            step.name
            for step in list_steps(slide, {"t": {2: 9}}, {"t_20240101_000000000"})
        )

    assert (
        get_step_names()
        == "Start, TRUNCATE PARTITION, TRUNCATE PARTITION, MERGE, RECLAIM, SPLIT, End"
    )
    assert get_step_names(merge=False, split=False, archive=True, via_staging=True) == (
        "Start, SWITCH, ARCHIVE EXISTS, TRUNCATE, SWITCH, ARCHIVE, TRUNCATE, End"
    )


TIMESTAMPS = st.datetimes(datetime(2022, 1, 1), datetime(2024, 6, 1))


@given(
    st.lists(TIMESTAMPS),
    st.sampled_from(Unit),
    st.integers(0, 400),
    st.integers(0, 40),
    TIMESTAMPS,
)
def test_slide_is_idempotent(values, unit, days, ahead, now):
    first_slide = make_slide(values, unit, days, ahead, now)
    assert (
        replace(first_slide, boundaries=first_slide.outcome).outcome
        == first_slide.outcome
    )
