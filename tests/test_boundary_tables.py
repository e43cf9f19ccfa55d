"""Check that reports match for DataFrame and in-memory boundaries, and collect at most one row at a time."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import DAILY_BOUNDARIES, NOW, POLICY, ROWS, bag, make_bets_df, day
from tideline import Boundaries, KeyedTable
from tideline.errors import InvalidSetup
from tideline.operators import census, retention
from tideline.plans.slide import Slide
from tideline.session import create_small_df

PARTITION_FUNCTIONS = {
    "daily": DAILY_BOUNDARIES.values,
    "irregular": [day(2, hours=12), day(10), day(10, hours=1), day(30_000)],
    "none": [],
}


@pytest.fixture
def tables(spark):
    return [
        KeyedTable(name, make_bets_df(spark, rows), "at")
        for name, rows in (ROWS | {"empty": []}).items()
    ]


@pytest.mark.parametrize(
    "values", PARTITION_FUNCTIONS.values(), ids=PARTITION_FUNCTIONS
)
def test_reports_match_in_memory_results_without_collecting_boundaries(
    spark, monkeypatch, tables, values
):
    boundaries_df = create_small_df(
        spark, zip([*values, *values, None]), "boundary timestamp_ntz"
    )
    policies = [POLICY, replace(POLICY, days_to_keep=0)]
    cutoff = POLICY.cutoff(NOW)
    collect_results = []
    original_collect = type(boundaries_df).collect

    def build_reports(boundaries):
        return [
            census.family_stats(tables, boundaries),
            retention.apply_retention(tables[0], boundaries, cutoff),
            retention.compare_retentions(tables, boundaries, NOW, [0, 5, 6, 400]),
            retention.find_orphaning_parents(
                tables[0],
                tables[1],
                "note",
                boundaries,
                day(20),
                F.count("*").alias("n"),
            ),
        ]

    def spy_collect(df):
        collect_results.append(original_collect(df))
        return collect_results[-1]

    with monkeypatch.context() as patch:
        patch.setattr(type(boundaries_df), "collect", spy_collect)
        actual = build_reports(boundaries_df) + [
            census.window_stats_from_table(tables, boundaries_df, policy, NOW)
            for policy in policies
        ]
    assert set(map(len, collect_results)) == {1}
    local_boundaries = Boundaries(values)
    expected = build_reports(local_boundaries) + [
        census.window_stats(tables, Slide(local_boundaries, policy, NOW))
        for policy in policies
    ]
    assert [(df.dtypes, bag(df)) for df in actual] == [
        (df.dtypes, bag(df)) for df in expected
    ]


def test_rejects_empty_family_and_incompatible_boundary_types(spark, tables):
    int_boundaries_df = create_small_df(spark, [(20240101,)], "boundary bigint")
    for family in ([], tables):
        with pytest.raises(InvalidSetup):
            census.family_stats(family, int_boundaries_df)
    with pytest.raises(InvalidSetup):
        retention.apply_retention(tables[0]._replace(key="id"), int_boundaries_df, NOW)
