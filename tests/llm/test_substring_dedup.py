from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    jaccard,
    generate_words,
    to_text,
    split_into_words,
)
from tests.support import bag
from tideline.llm import substring_dedup
from tideline.llm.arrays import counts_to_offsets
from tideline.llm.compact_windows import build_compact_windows, find_covered_intervals
from tideline.llm.substring_dedup import remove_repeated_passages


def replace_every_nth_word(words, step):
    return [
        f"new{pos}" if pos % step == step // 2 else word
        for pos, word in enumerate(words)
    ]


ORIGINAL = generate_words("original", 900)
SCATTERED = generate_words("scattered", 50)
LONG = generate_words("long", 20_000)
TEXTS = {
    **{f"odd {n}": text for n, text in enumerate(EDGE_CASE_TEXTS)},
    **{f"clean {n}": generate_words(n, 30 * n) for n in range(1, 20)},
    "original": ORIGINAL,
    **{
        f"quote {n}": generate_words(-n, 9 * n)
        + ORIGINAL[11 * n : 12 * n + 49]
        + generate_words(n / 7, 30)
        for n in range(1, 40)
    },
    **{f"crowd {n}": ORIGINAL[700:790] for n in range(70)},
    "short quote": generate_words("a", 60) + ORIGINAL[:35] + generate_words("b", 60),
    "near copy": replace_every_nth_word(ORIGINAL, 48),
    "loose copy": replace_every_nth_word(ORIGINAL, 9),
    **{
        f"fragment {n}": generate_words(n / 3, 60)
        + SCATTERED[n : n + 30]
        + generate_words(n / 9, 60)
        for n in range(21)
    },
    "scattered": SCATTERED,
    "scattered again": SCATTERED,
    "one word": ["la"] * 700,
    "refrain": generate_words("refrain", 30) * 20,
    "long": LONG,
    "end of long": generate_words("c", 10) + [word.upper() for word in LONG[-50:]],
}


def iter_passages():
    for name, text in TEXTS.items():
        words = [word.lower() for word in split_into_words(to_text(text))]
        yield from (
            (name, start, tuple(words[start : start + 50]))
            for start in range(len(words) - 49)
        )


def removed_word_positions(row):
    return {pos for start, end in row.spans for pos in range(start, end)}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = (
        remove_repeated_passages(make_documents_df(spark, TEXTS.values()))
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(TEXTS, rows, strict=True))


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=24), min_size=1, max_size=3),
    st.integers(1, 12),
)
@example([[6, 5] * 9 + [0, 6], [5] * 13], 12)
def test_each_passage_maps_to_one_window_centred_on_its_leftmost_min_hash(texts, width):
    hashes = np.array(sum(texts, []), np.uint32) << 29
    offsets = counts_to_offsets([len(text) for text in texts])
    windows = build_compact_windows(hashes, offsets[:-1], offsets[1:], width).T.tolist()
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start, end in (
            (start, end)
            for start in range(doc_start, doc_end)
            for end in range(start + width, doc_end + 1)
        ):
            matching_centres = [
                centre
                for left, centre, right in windows
                if left <= start <= centre < end <= right
            ]
            assert matching_centres == [start + hashes[start:end].argmin()]


@pytest.mark.parametrize("kinds", [3, 200, 2**32])
def test_windows_are_correct_across_strides_and_overlapping_ranges(kinds):
    hashes = np.random.default_rng(kinds).integers(kinds, size=80_000, dtype=np.uint32)
    lefts = np.array([0, 70_000])
    rights = np.array([70_020, 80_000])
    width = 46
    actual = [
        (start, centre)
        for left, centre, right in build_compact_windows(
            hashes, lefts, rights, width
        ).T.tolist()
        for start in range(
            max(left, centre - width + 1), min(centre, right - width) + 1
        )
    ]
    starts = [
        start
        for left, right in zip(lefts, rights)
        for start in range(left, right - width + 1)
    ]
    assert sorted(actual) == [
        (start, start + hashes[start : start + width].argmin()) for start in starts
    ]


@pytest.mark.parametrize("kinds", [3, 40, 400, 2**32])
def test_aligned_passage_matching_agrees_with_exact_jaccard(kinds):
    rng = np.random.default_rng(kinds)
    matcher = substring_dedup._PassageMatcher(2, 8, Fraction(3, 5), 1, 1)
    for _ in range(300):
        shingles, noise = rng.integers(kinds, size=(2, 30), dtype=np.uint32)
        noisy_shingles = np.where(
            rng.random(30) < 0.25, noise, np.roll(shingles, rng.choice([0, 0, 1]))
        )
        passages, candidates = matcher._passages(shingles.tobytes()), matcher._passages(
            noisy_shingles.tobytes()
        )
        verbatim, matched = np.zeros((2, len(passages)), bool)
        spans = matcher._aligned(passages, candidates, verbatim, matched)
        similar_indices = [
            i
            for i, (a, b) in enumerate(zip(passages, candidates))
            if 5 * len({*a} & {*b}) >= 3 * len({*a, *b})
        ]
        assert np.flatnonzero(matched | verbatim).tolist() == similar_indices
        assert verbatim.tolist() == (passages == candidates).all(axis=1).tolist()
        expected = np.array(similar_indices, int) + matcher._shared_words(
            passages[similar_indices], candidates[similar_indices]
        )
        assert {pos for span in spans for pos in range(*span)} == {
            pos for span in expected.T for pos in range(*span)
        }


@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(1, 6)), max_size=8),
    st.integers(1, 4),
)
def test_interval_join_finds_positions_with_minimum_coverage(intervals, min_coverage):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    actual = [
        pos
        for start, end in zip(
            *find_covered_intervals(starts, starts + lengths, min_coverage)
        )
        for pos in range(start, end)
    ]
    assert actual == [
        pos
        for pos in range(20)
        if ((starts <= pos) & (pos < starts + lengths)).sum() >= min_coverage
    ]


def test_removes_all_exact_duplicate_passages(cleaned):
    seen = set()
    removed = {name: removed_word_positions(row) for name, row in cleaned.items()}
    for name, start, words in iter_passages():
        assert words not in seen or removed[name] >= set(range(start, start + 50)), name
        seen.add(words)


def test_removes_only_words_in_passages_similar_to_an_earlier_passage(cleaned):
    prefix_index = {}
    removed = {name: removed_word_positions(row) for name, row in cleaned.items()}
    for name, start, words in iter_passages():
        shingles = frozenset(words[i : i + 5] for i in range(46))
        if removed[name].intersection(range(start, start + 50)):
            candidates = set().union(
                *(prefix_index.get(shingle, ()) for shingle in sorted(shingles)[:12])
            )
            if any(jaccard(shingles, candidate) >= 0.75 for candidate in candidates):
                removed[name].difference_update(range(start, start + 50))
        for shingle in sorted(shingles)[:12]:
            prefix_index.setdefault(shingle, set()).add(shingles)
    assert not any(removed.values())


def test_removes_near_duplicate_without_exact_match_and_keeps_texts_below_threshold(
    cleaned,
):
    assert cleaned["near copy"].n_removed > 0.95 * len(ORIGINAL)
    first_source, *other_sources = (
        list(TEXTS)[doc_id] for doc_id in cleaned["near copy"].source_ids
    )
    assert first_source == "original" and all(
        name.startswith("quote") for name in other_sources
    )
    assert cleaned["loose copy"].n_removed == cleaned["short quote"].n_removed == 0


@pytest.mark.parametrize("tile_windows", [None, 2])
def test_removes_passage_whose_match_is_not_first_in_its_signature_buckets(
    spark, monkeypatch, tile_windows
):
    if tile_windows:
        monkeypatch.setattr(substring_dedup, "TILE_WINDOWS", tile_windows)
    texts = []
    for chain in range(60):
        words = generate_words(f"chain {chain}", 50)
        for pos in (8, 16, 24, 32, 40):
            words = [*words[:pos], f"edit{chain}at{pos}", *words[pos + 1 :]]
            texts.append(words)
    shingle_sets = [{tuple(words[i : i + 5]) for i in range(46)} for words in texts]
    similar_ids = [
        {
            other_id
            for other_id in range(doc_id)
            if jaccard(shingle_sets[doc_id], shingle_sets[other_id]) >= 0.75
        }
        for doc_id in range(len(shingle_sets))
    ]
    rows = remove_repeated_passages(make_documents_df(spark, texts)).collect()
    assert all(set(row.source_ids) <= similar_ids[row.doc_id] for row in rows)
    assert all(row.n_removed == 50 * bool(row.source_ids) for row in rows)
    # At a similarity of 0.8, about 1% of passages are missed because too few signatures match.
    assert sum(row.n_removed > 0 for row in rows) >= 0.97 * sum(map(bool, similar_ids))


def test_removes_near_duplicates_extending_past_source_boundaries(spark):
    edits = {
        "inserted": lambda words, n: [
            *words[: 8 + n % 34],
            "new",
            *words[8 + n % 34 : 49],
        ],
        "deleted": lambda words, n: [*words[: 8 + n % 34], *words[9 + n % 34 :], "new"],
        "shifted left": lambda words, n: [
            *words[2 + n % 4 :],
            *generate_words(f"end {n}", 2 + n % 4),
        ],
        "shifted right": lambda words, n: [
            *generate_words(f"start {n}", 2 + n % 4),
            *words[: 48 - n % 4],
        ],
    }
    pairs = [
        (
            edit_type,
            words := generate_words(f"{edit_type} {n}", 50),
            edits[edit_type](words, n),
        )
        for edit_type in edits
        for n in range(100)
    ]
    rows = remove_repeated_passages(
        make_documents_df(spark, [text for _, *texts in pairs for text in texts])
    ).collect()
    removed_counts = {row.doc_id: row.n_removed for row in rows}
    hits_by_edit_type = {edit_type: [] for edit_type in edits}
    for pair_index, (edit_type, *texts) in enumerate(pairs):
        assert removed_counts[2 * pair_index] == 0
        if (
            jaccard(*({tuple(words[i : i + 5]) for i in range(46)} for words in texts))
            >= 0.75
        ):
            hits_by_edit_type[edit_type].append(removed_counts[2 * pair_index + 1] > 0)
    assert all(
        len(hits) > 90 and np.mean(hits) >= 0.9 for hits in hits_by_edit_type.values()
    )


def test_removes_exactly_the_reported_spans_from_text(cleaned):
    for name, row in cleaned.items():
        text, removed = to_text(TEXTS[name]) or "", removed_word_positions(row)
        assert (row.n_words, row.n_removed) == (
            len(split_into_words(text)),
            len(removed),
        )
        assert split_into_words(row.text) == [
            word
            for pos, word in enumerate(split_into_words(text))
            if pos not in removed
        ]
        assert removed or row.text == text


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    first = generate_words(1, 60)
    second = generate_words(2, 70)
    rows = [(None, first), (5, first), (5, first), (5, second), (-2, second)]
    result_df = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert bag(result_df) == bag([(None, 60), (5, 0), (5, 0), (5, 70), (-2, 0)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
