import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_packed_without_gaps,
    make_documents_df,
    generate_words,
    to_text,
)
from tideline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tideline.llm.packing_plan import (
    MIN_GRADIENT,
    exact_fit_combinations,
    nonnegative_least_squares,
    plan_packing,
)
from tideline.llm.queries import tokenizer_path
from tideline.llm.tokenizing import Encoder, splits_at_spaces

HISTOGRAMS = st.lists(st.integers(0, 400) | st.just(0), min_size=1, max_size=40).map(
    lambda counts: np.array([0, *counts])
)


@pytest.fixture(scope="module")
def encode():
    return brute_force.load_reference_encoder(tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    tokenizer_json = Path(tokenizer_path()).read_text()
    assert splits_at_spaces(tokenizer_json)
    return Encoder(tokenizer_json, by_word=True)


FRAGMENTS = st.sampled_from(
    [*" \t\n\x1c\x85\xa0 　'1.éя🙂", " ", " the", "s", "ll", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, max_size=15).map("".join), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS, and more"
    [chunk] = chunk_documents(
        make_documents_df(spark, [text]), path, end_id=7
    ).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [
        *brute_force.load_reference_encoder(path)(text),
        7,
    ]


@settings(deadline=None)
@given(HISTOGRAMS)
def test_nonnegative_least_squares_satisfies_kkt_conditions(histogram):
    combinations = exact_fit_combinations(histogram > 0)
    assert (combinations.sum(axis=0) == len(histogram) - 1).all()
    matrix = (combinations == np.arange(1, len(histogram))[:, None, None]).sum(axis=1)
    repeats = nonnegative_least_squares(combinations, histogram)
    gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (repeats >= 0).all() and (gradient <= MIN_GRADIENT + 1e-6).all()
    assert np.allclose(gradient[repeats > 0], 0, atol=1e-6)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_uses_each_chunk_exactly_once(histogram):
    used_counts = np.zeros_like(histogram)
    for lengths, repeats in plan_packing(histogram):
        assert repeats > 0 and 0 < sum(lengths) < len(histogram)
        np.add.at(used_counts, list(lengths), repeats)
    assert (used_counts == histogram).all()


def test_plan_finds_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 2 * 10**9, 10**9
    assert plan_packing(histogram) == [((4, 3, 3), 10**9)]


def test_packed_sequences_preserve_all_token_ids(spark, encode):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, to_text(generate_words(0, 30_000)), " a" * 63, " a" * 64]
        ),
        *((100 + i, to_text(generate_words(i, 1 + i % 40))) for i in range(300)),
        *[(-1, "a third of all rows are this one")] * 150,
        (None, "no id"),
    ]
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, rows), tokenizer_path(), window=64),
        window=64,
    )
    chunks, expected = packed_df.collect(), Counter()
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 64).collect()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in chunks
    )
    assert sum(
        chunk.length for chunk in chunks
    ) > 0.98 * 64 * assert_packed_without_gaps(chunks, 64)


@pytest.mark.parametrize(("words", "ids"), [(3, 4), (4, 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, ids):
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, [" a" * words]), tokenizer_path(), 16),
        16,
    )
    assert len(assemble_sequences(packed_df, 16).first().ids) == 4 * ids


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = spark.range(1, 9).selectExpr(
        "id AS length", "id AS rank", "id AS place", "0 AS offset", "id AS piece"
    )
    packed = pack_chunks(chunks_df, 9).collect()
    assert assert_packed_without_gaps(packed, 9) == 4 and all(
        row.rank == row.place == row.piece == row.length for row in packed
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, 6)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(
            chunk_documents(make_documents_df(spark, []), tokenizer_path())
        ).count()
        == 0
    )
