import math
from collections import Counter, defaultdict

import pytest

from tests.llm import brute_force
from tests.llm.support import make_documents_df, generate_words, split_into_words
from tests.support import bag
from tideline.llm.mixing import cyclic_weights, mix_documents, plan_mix

# With this budget, one source hits the copy limit, some are upsampled and others are downsampled.
BUDGET = 0.7

DOCS_PER_SOURCE = {
    "hot": 400,
    "Z": 150,
    "a": 200,
    "é": 20,
    "𝒳": 120,
    "ｚ": 170,
    None: 90,
}
ROWS = [
    *(
        (1000 * source_index + i, generate_words(i, 2 + i**2 % 97), source)
        for source_index, (source, count) in enumerate(DOCS_PER_SOURCE.items())
        for i in range(count)
    ),
    *[(-1, "the same row many times", "hot")] * 500,
    (-2, generate_words(0, 20_000), "hot"),
    (-3, None, "a"),
    (None, "no id", "a"),
    (-4, " ", "without words"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, cyclic_weights(docs, (3, 1, 2)), BUDGET).collect()


def test_each_source_meets_its_target(docs, plan):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in docs.collect():
        source_sizes[row.source] += len(split_into_words(row.text))
    targets = brute_force.compute_mix_targets(source_sizes, BUDGET)
    assert len(plan) == len(ROWS)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.002)


def test_copy_counts_are_rounded_from_exponentially_tilted_rates(plan):
    tilts = defaultdict(set)
    for row in plan:
        assert (
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            and row.taken == row.copies * row.size
        )
        if row.size and 0 < row.rate < 2:
            tilts[row.source].add(round(math.log(row.rate) / row.size, 10))
    assert len(tilts) > 2 and all(
        len(source_tilts) == 1 for source_tilts in tilts.values()
    )


def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    mixed = mix_documents(docs.repartition(5), cyclic_weights(docs, (3, 1, 2)), BUDGET)
    assert mixed.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert bag(mixed.select("doc_id", "source")) == expected


def test_unweighted_source_is_excluded_and_large_budget_respects_max_copies(spark):
    docs = make_documents_df(
        spark,
        [(1, "a b", "kept"), (2, "c", "kept"), (3, "", "kept"), (4, "d e", "unlisted")],
    )
    weights = spark.createDataFrame(
        [("kept", 1), ("absent", 5)], "source string, weight int"
    )
    assert bag(plan_mix(docs, weights, 9, 3).select("doc_id", "copies")) == bag(
        [(1, 3), (2, 3), (3, 1), (4, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, [1])).count() == 0


def test_sampling_rates_match_bisection(spark):
    rows = [(n, generate_words(n, 5 + n * n % 60), "abc"[n % 3]) for n in range(600)]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, cyclic_weights(docs, (3, 1, 2)), 0.9, 2).collect()
    for source in "abc":
        source_rows, low, high = (
            [row for row in plan if row.source == source],
            -1.0,
            1.0,
        )
        for _ in range(60):
            tilt = (low + high) / 2
            rates = [min(math.exp(tilt * row.size), 2) for row in source_rows]
            is_below_target = (
                sum(rate * row.size for rate, row in zip(rates, source_rows))
                < source_rows[0].target
            )
            low, high = (tilt, high) if is_below_target else (low, tilt)
        assert [row.rate for row in source_rows] == pytest.approx(rates, rel=0.005)
