"""Tests that compare join-based BPE encoding and decoding with running the tokenizer on full texts."""

import multiprocessing
import os
import pickle
import random
import string
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    to_text,
)
from tests.support import bag, get_executed_plan
from tideline.llm.arrays import frugal
from tideline.llm.bpe import encode_texts, build_word_table
from tideline.llm.queries import tokenizer_path
from tideline.llm.tokens import Tokens
from tideline.llm.vocabulary import Vocabulary
from tideline.llm.words import BATCH_BYTES, text_batches
from tideline.session import create_small_df

TEXT_FRAGMENTS = [
    *"aZ7 \n\t.,!'<|é中🙂  \u0085́\x00\x1f",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=4,
    )
)
@settings(deadline=None, max_examples=500)
def test_splits_only_at_pre_tokenizer_boundaries(vocabulary, tokenizer, texts):
    def pre_tokenize(text):
        parts = text.split("<|endoftext|>")
        return [
            piece
            for part in parts
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part)
        ]

    for text, words in zip(
        texts, vocabulary.split(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert "".join(words) == text and [
            piece for word in words for piece in pre_tokenize(word)
        ] == pre_tokenize(text)


@pytest.mark.parametrize("frequent_words", [0, 20, 100_000])
def test_encoding_matches_tokenizer_and_round_trips(
    spark, vocabulary, tokenizer, frequent_words
):
    random_texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=40)) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_words(1, 250_000),
        "z" * 50_000,
        *(generate_words(seed, 30) for seed in range(20)),
    ]
    rows = [(doc_id, to_text(text)) for doc_id, text in enumerate(texts)]
    rows += [(5, "same id"), (5, "same id"), (None, "no id"), (None, "none either")]
    encoded = encode_texts(make_documents_df(spark, rows), vocabulary, frequent_words)
    assert bag((doc_id, tuple(ids)) for doc_id, ids in encoded.rows().collect()) == bag(
        (doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text in rows
    )
    assert bag(encoded.decode(vocabulary).drop("ids")) == bag(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary, tokenizer):
    table = build_word_table(
        make_documents_df(spark, ["to be, or not to be"] * 9), vocabulary
    ).collect()
    assert bag(row[:2] for row in table) == bag(
        {"to": 9, " be": 18, ",": 9, " or": 9, " not": 9, " to": 9}.items()
    )
    assert all(row.ids == tokenizer.encode(row.word).ids for row in table)


def run_in_subprocess(func, *args):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        return executor.submit(func, *args).result()


def get_private_rss_mb():
    _, resident, shared, *_ = map(int, Path("/proc/self/statm").read_text().split())
    return (resident - shared) * os.sysconf("SC_PAGE_SIZE") >> 20


def sizes_after_each_task(shipped_vocabulary, tasks):
    # Distinct synthetic words, mimicking the input to a task that builds the word table.
    words = pa.array(
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=12))
        for seed in range(10_000)
    )
    rss_mb = []
    for _ in range(tasks):
        pickle.loads(shipped_vocabulary).encode(words)
        rss_mb.append(get_private_rss_mb())
    return rss_mb


def test_worker_does_not_leak_memory_across_tasks(vocabulary):
    rss_mb = run_in_subprocess(sizes_after_each_task, pickle.dumps(vocabulary), 24)
    assert max(rss_mb) - max(rss_mb[:4]) < 30, rss_mb


def mb_kept_into_the_next_task(shipped_vocabulary):
    words = pa.array(["word"])
    baseline_mb = get_private_rss_mb()
    pickle.loads(shipped_vocabulary).encode(words)
    return next(frugal(lambda batches: [get_private_rss_mb()])([])) - baseline_mb


def test_tokenizer_memory_is_released_before_next_task(vocabulary):
    assert run_in_subprocess(mb_kept_into_the_next_task, pickle.dumps(vocabulary)) < 15


def test_words_are_extracted_from_size_limited_batches(spark, vocabulary, monkeypatch):
    rows_seen = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def spy_text_batches(batches):
        for batch in batches:
            rows_seen.add(len(batch))
            oversized_batches.add(int(batch.nbytes > 1.5 * BATCH_BYTES))
            yield from text_batches([batch])

    monkeypatch.setattr("tideline.llm.bpe.text_batches", spy_text_batches)
    docs = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' word' || id, 1000) AS text"
    )
    encode_texts(docs, vocabulary)
    assert (rows_seen.value, oversized_batches.value) == (2000, 0)


def test_decoding_arbitrary_ids_matches_tokenizer_without_shuffle(
    spark, vocabulary, tokenizer
):
    id_lists = [
        random.Random(seed).choices([*range(94, 256), 50256, 60000, 1000], k=seed % 9)
        for seed in range(400)
    ]
    rows = [
        (row_id, ids, "old", "kept")
        for row_id, ids in enumerate([*id_lists, None, [None, 64]])
    ]
    conflicting_df = create_small_df(
        spark, rows, "id int, ids array<int>, decoded string, rows string"
    )
    decoded = Tokens.of(conflicting_df).decode(vocabulary).drop("ids")
    assert bag(decoded) == bag(
        (
            row_id,
            "kept",
            tokenizer.decode(
                [token_id for token_id in ids or [] if token_id],
                skip_special_tokens=False,
            ),
        )
        for row_id, ids, *_ in rows
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        decoded
    ) and "hashpartitioning" not in get_executed_plan(decoded)


def test_decodes_empty_input_and_full_vocabulary(spark, vocabulary, tokenizer):
    assert (
        encode_texts(make_documents_df(spark, []), vocabulary)
        .decode(vocabulary)
        .collect()
        == []
    )
    ids = list(range(tokenizer.get_vocab_size()))
    decoded = (
        Tokens.of(create_small_df(spark, [(ids,)], "ids array<long>"))
        .decode(vocabulary)
        .first()
        .decoded
    )
    assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_tokenizer_that_modifies_its_input():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
