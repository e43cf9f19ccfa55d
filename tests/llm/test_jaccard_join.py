import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    jaccard,
    generate_words,
    to_text,
)
from tests.support import bag
from tideline.llm.components import connected_components
from tideline.llm.jaccard_join import jaccard_components, jaccard_join
from tideline.llm.skipping_join import find_similar_sets
from tideline.llm.words import hash_shingles
from tideline.llm.workspace import Workspace

UNIQUE_WORDS = [f"u{i}" for i in range(400)]
BOILERPLATE = generate_words("boilerplate", 60)
LONG_DOC_WORDS = generate_words("long", 60_000)
TEXTS = [
    to_text(text)
    for text in [
        *EDGE_CASE_TEXTS,
        *(generate_words(i, 5 + i) for i in range(40)),
        *(
            replace_random_words(generate_words("crowd", 150), i, i % 6)
            for i in range(60)
        ),
        *(UNIQUE_WORDS[10 * i : 10 * i + 100] for i in (5, 0, 9, 1, 8, 2, 7, 3, 6, 4)),
        *(BOILERPLATE + generate_words(-i, 3 * i) for i in range(1, 16)),
        *(
            UNIQUE_WORDS[300:312],
            UNIQUE_WORDS[300:310],
            UNIQUE_WORDS[320:333],
            UNIQUE_WORDS[320:330],
        ),
        *(
            LONG_DOC_WORDS,
            replace_random_words(LONG_DOC_WORDS, 1, 900),
            LONG_DOC_WORDS[:40_000],
        ),
        *("É b", "é b", "la " * 50, "LA " * 7),
    ]
]


def shingles(text):
    words = (text or "").encode().lower().split()
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    ]


def brute_force_links(sets):
    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and jaccard(sets[a], sets[b]) >= 0.75
    }


def brute_force_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


SHINGLE_SETS = [frozenset(shingles(text)) for text in TEXTS]


@given(
    st.lists(
        st.text("aAb \n\x00é", max_size=30) | st.text("ab", min_size=7, max_size=18),
        max_size=6,
    )
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes = hash_shingles(pa.array(["sliced off", *texts])[1:], 5)
    expected = [shingle for text in texts for shingle in shingles(text)]
    assert hashes.counts.tolist() == [len(shingles(text)) for text in texts]
    assert (
        len(set(zip(hashes.values, expected)))
        == len(set(expected))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_find_similar_sets_yields_each_pair_once_with_overlap(sets, threshold):
    actual = [
        (*sorted((index, other)), overlap)
        for index, others, overlaps in find_similar_sets(
            [np.array(sorted(items)) for items in sets], threshold
        )
        for other, overlap in zip(others, overlaps)
    ]
    pairs = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    ]
    assert sorted(actual) == [
        (a, b, overlap)
        for a, b, overlap in pairs
        if overlap >= threshold * len(sets[a] | sets[b])
    ]


def test_components_match_brute_force_regardless_of_block_size(spark):
    expected = Counter(
        zip(
            range(len(SHINGLE_SETS)),
            map(len, SHINGLE_SETS),
            brute_force_roots(len(SHINGLE_SETS), brute_force_links(SHINGLE_SETS)),
        )
    )
    assert bag(jaccard_components(make_documents_df(spark, TEXTS))) == expected
    assert (
        bag(jaccard_components(make_documents_df(spark, TEXTS), block_sets=3))
        == expected
    )


def test_pairs_and_members_cover_all_edges(spark):
    members, pairs = jaccard_join(make_documents_df(spark, TEXTS), block_sets=16)
    class_ids = [
        SHINGLE_SETS.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(SHINGLE_SETS)
    ]
    assert bag(members) == Counter(
        zip(range(len(SHINGLE_SETS)), map(len, SHINGLE_SETS), class_ids)
    )
    cross_class_edges = [
        (a, b)
        for a, b in brute_force_links(SHINGLE_SETS)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert bag(pairs) == Counter(
        (a, b, jaccard(SHINGLE_SETS[a], SHINGLE_SETS[b])) for a, b in cross_class_edges
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    first = generate_words(1, 80)
    second = generate_words(2, 80)
    rows = [
        (7, first),
        (7, first),
        (7, second),
        (9, replace_random_words(second, 0, 1)),
        (-3, replace_random_words(first, 0, 1)),
        (None, first),
    ]
    components = jaccard_components(make_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert bag(components) == bag([(7, -3)] * 3 + [(9, -3), (-3, -3), (None, None)])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).count() == 0


def test_path_graph_and_star_graph_each_form_one_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(100, 200)),
        (700, 700),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long"), Workspace(spark)
    )
    assert dict(roots.collect()) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
