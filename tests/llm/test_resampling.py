"""Test importance resampling against a brute-force reference implementation."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    to_text,
)
from tests.support import bag
from tideline.llm.hashed_ngrams import SHORT_WORD_BYTES, ngram_buckets
from tideline.llm.resampling import filter_sampled, resample

TARGET_TEXTS = [
    to_text([f"t{word}" for word in generate_words(seed, 80, vocabulary=30)])
    for seed in range(10)
] + [None, ""]

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "Z", "9", " ", "_", "\n", "É", "é", "🙂", " ", "\x7f", "x" * SHORT_WORD_BYTES]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=5))
@settings(deadline=None)
def test_ngram_buckets_match_checksums_of_joined_words(texts):
    actual = [[] for _ in texts]
    for values, offsets in ngram_buckets(pa.array(texts, pa.string()), 3, 10_000):
        for i, buckets in enumerate(actual):
            buckets += values[offsets[i] : offsets[i + 1]].tolist()
    assert actual == [brute_force.ngram_buckets(text) for text in texts]


@pytest.mark.parametrize("target", [TARGET_TEXTS, []])
def test_sample_matches_brute_force_on_edge_cases(spark, target):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_words(seed, 15 + seed % 30) for seed in range(150)),
        generate_words(0, 100_000),
        "y" * 300_000,
    ]
    duplicate_rows = [(500, to_text(TARGET_TEXTS[0]))] * 3 + [
        (None, TARGET_TEXTS[1]),
        (-4, TARGET_TEXTS[1]),
        (7, TARGET_TEXTS[2]),
    ]
    rows = [
        (doc_id, to_text(text)) for doc_id, text in enumerate(texts)
    ] + duplicate_rows
    sample_df = resample(
        make_documents_df(spark, rows), make_documents_df(spark, target), share=0.29
    )
    assert bag(sample_df) == bag(
        brute_force.importance_sample(rows, target, percent=29)
    )


def test_score_ties_are_broken_by_smallest_doc_id(spark):
    rows = [(doc_id, "same text") for doc_id in range(400)]
    sampled_rows = resample(
        make_documents_df(spark, rows),
        make_documents_df(spark, TARGET_TEXTS),
        share=1,
        min_words=2,
    ).collect()
    assert len({row.score for row in sampled_rows}) < 400
    assert [
        row.rank
        for row in sorted(sampled_rows, key=lambda row: (-row.score, row.doc_id))
    ] == list(range(1, 401))


def test_samples_documents_similar_to_target(spark):
    similar_texts = [
        [f"t{word}" for word in generate_words(seed, 40, vocabulary=30)]
        for seed in range(100, 105)
    ]
    docs_df = make_documents_df(
        spark, similar_texts + [generate_words(seed, 40) for seed in range(95)]
    )
    sampled_df = filter_sampled(
        docs_df, resample(docs_df, make_documents_df(spark, TARGET_TEXTS))
    )
    assert sampled_df.columns == docs_df.columns and sorted(
        row.doc_id for row in sampled_df.collect()
    ) == [0, 1, 2, 3, 4]


def test_handles_empty_input_and_rejects_invalid_share(spark):
    assert (
        resample(
            make_documents_df(spark, []), make_documents_df(spark, TARGET_TEXTS)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="share"):
        resample(
            make_documents_df(spark, []),
            make_documents_df(spark, TARGET_TEXTS),
            share=5,
        )
