from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import jaccard
from tideline.llm.aligned_search import find_earlier_matches


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
)
@pytest.mark.parametrize("vocabulary", [6, 30, 2**32])
def test_search_matches_all_pairs_comparison(threshold, vocabulary):
    rng = np.random.default_rng(vocabulary)
    count = 150
    width = 12
    noise = rng.integers(0, vocabulary, (count, 2 * width - 1), np.uint32)
    contexts = np.where(rng.random(noise.shape) < 0.25, noise, noise[0])
    cells, (is_query, is_indexed) = (
        np.sort(rng.integers(0, 4, count)),
        rng.random((2, count, width)) < 0.6,
    )
    actual = {
        (query, offset): match
        for offset, queries, matches in find_earlier_matches(
            contexts, cells, is_query, is_indexed, threshold
        )
        for query, match in zip(queries, matches)
    }
    for offset in range(width):
        sets = [set(row) for row in contexts[:, offset : offset + width].tolist()]
        for query in range(count):
            candidates = np.flatnonzero(
                is_query[query, offset]
                & is_indexed[:query, offset]
                & (cells[:query] == cells[query])
            )
            similar = [
                other
                for other in candidates
                if jaccard(sets[query], sets[other]) >= threshold
            ]
            assert actual.get((query, offset)) in (similar or [None])
