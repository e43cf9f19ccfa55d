"""Test ranking by regular sampling against an in-memory sort."""

import random

import pytest

from tideline.llm import regular_sampling
from tideline.llm.regular_sampling import partition_into_segments, rank_rows
from tideline.session import create_small_df

KEY_DISTRIBUTIONS = {
    "random": lambda i: random.Random(i).randrange(-(2**63), 2**63),
    "rising": lambda i: i,
    "a third tied": lambda i: i if i % 3 else 7,
    "all tied": lambda i: 0,
}


def keyed(spark, keys):
    return create_small_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key long, number long"
    )


def assert_ranked(rows, keys):
    rows = sorted(rows, key=lambda row: row.rank)
    assert [row.rank for row in rows] == list(range(1, len(keys) + 1))
    assert [row.key for row in rows] == sorted(keys)
    assert sorted(row.number for row in rows) == list(range(len(keys)))


@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_ranks_are_exact_and_segments_are_at_most_twice_target_size(spark, shape):
    keys = [KEY_DISTRIBUTIONS[shape](i) for i in range(6000)]
    assert_ranked(
        rank_rows(keyed(spark, keys), ["key"], segment_rows=400).collect(), keys
    )
    runs_df, segment_col, num_segments = partition_into_segments(
        keyed(spark, keys), ["key"], 400
    )
    sizes = [size for _, size in runs_df.groupBy(segment_col).count().collect()]
    assert len(sizes) == num_segments > 10 and max(sizes) <= 2 * 400


@pytest.mark.parametrize("keys", [[], [5], [2, 1], [3, 3, -1]])
def test_fewer_rows_than_segments(spark, keys):
    assert_ranked(rank_rows(keyed(spark, keys), ["key"]).collect(), keys)


def test_secondary_sort_columns_break_ties(spark):
    rows = rank_rows(
        keyed(spark, [i % 4 for i in range(500)]).repartition(5), ["key", "number"]
    ).collect()
    assert [row.rank for row in sorted(rows)] == list(range(1, 501))


def test_sample_too_large_to_collect_is_ranked_on_executors(spark, monkeypatch):
    monkeypatch.setattr(regular_sampling, "FETCHED_SAMPLES", 70)
    keys = [KEY_DISTRIBUTIONS["a third tied"](i) for i in range(6000)]
    assert_ranked(
        rank_rows(keyed(spark, keys), ["key"], segment_rows=400).collect(), keys
    )
