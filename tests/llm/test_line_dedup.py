import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    uses_python_udf,
    to_text,
)
from tests.support import bag, get_executed_plan
from tideline.llm import crowded_lists, line_dedup, prefix_join
from tideline.llm.columns import prepare_corpus
from tideline.llm.line_dedup import remove_similar_lines
from tideline.session import create_small_df


def generate_line_variant(rng):
    """Return one of 25 template lines with words randomly replaced, dropped or reordered."""
    template_id = rng.randrange(25)
    words = replace_random_words(
        generate_words(template_id, 3 + 2 * template_id, 300),
        rng.randrange(4),
        rng.randrange(1 + template_id // 4),
    )
    return to_text(rng.sample(words, len(words) - rng.randrange(3)))


RNG = random.Random(0)
LONG_LINE_WORDS = [f"u{i}" for i in range(30_000)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "\n".join(generate_line_variant(RNG) for _ in range(5))
        + "\nAll rights reserved"
        for _ in range(120)
    ),
    "p q r s\n\n \np q r s t\np q r s t u\r\nq\tp  r\nq p r",
    "k1  k2 k3 k4 \nk1  k2 k3 k5 \n k1 k2  k3 k4 k6",
    *(
        to_text(words)
        for words in (
            LONG_LINE_WORDS,
            LONG_LINE_WORDS[:24_000],
            LONG_LINE_WORDS[:19_000],
        )
    ),
    "\n".join(["again"] * 2000),
]


@pytest.mark.parametrize(
    ("threshold", "crowded_holders"), [(0.8, prefix_join.CROWDED_HOLDERS), (0.6, 16)]
)
def test_lines_match_brute_force(
    spark, monkeypatch, threshold, crowded_holders, written_plans
):
    monkeypatch.setattr(prefix_join, "CROWDED_HOLDERS", crowded_holders)
    cleaned = remove_similar_lines(make_documents_df(spark, TEXTS), threshold)
    assert bag(cleaned) == Counter(
        brute_force.dedup_similar_lines(enumerate(TEXTS), threshold)
    )
    assert not uses_python_udf(*written_plans, get_executed_plan(cleaned))


@pytest.fixture
def joined_pairs(monkeypatch):
    """Record the number of candidate posting pairs that each join step produces, before filtering."""
    counts, original_verify = [], prefix_join._verify

    def spy_verify(candidates, *args):
        counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(prefix_join, "_verify", spy_verify)
    return counts


def test_splitting_and_tiling_hot_posting_lists_preserves_matches(
    spark, monkeypatch, joined_pairs
):
    monkeypatch.setattr(prefix_join, "CROWDED_HOLDERS", 8)
    monkeypatch.setattr(crowded_lists, "PAIRS_PER_POSTING", 4)
    monkeypatch.setattr(crowded_lists, "TILE", 4)
    rng = random.Random(1)
    vocabulary = [f"v{i}" for i in range(22)]
    texts = [to_text(rng.sample(vocabulary, rng.randint(1, 11))) for _ in range(1500)]
    cleaned = remove_similar_lines(make_documents_df(spark, texts), 0.7)
    assert bag(cleaned) == Counter(
        brute_force.dedup_similar_lines(enumerate(texts), 0.7)
    )
    assert len(joined_pairs) > 5


def test_templated_lines_do_not_produce_quadratic_candidate_pairs(spark, joined_pairs):
    texts = [f"this was posted by user{i}" for i in range(20_000)] + [
        "posted by this was"
    ]
    cleaned = (
        remove_similar_lines(make_documents_df(spark, texts))
        .filter("n_removed > 0")
        .select("doc_id")
    )
    assert bag(cleaned) == bag([(20_000,)])
    assert sum(joined_pairs) < 5 * len(texts)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [(None, "a b\nnew"), (4, "a b\nc"), (4, "a b\nc"), (4, "d\ne\nf"), (-1, "c")]
    cleaned = remove_similar_lines(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert bag(cleaned) == bag(
        [(None, "new"), (4, "a b"), (4, "a b"), (4, "d\ne\nf"), (-1, "c")]
    )


def test_line_content_join_shuffles_each_side_once(spark):
    corpus = prepare_corpus(
        make_documents_df(spark, [(1, "a\nb c"), (1, "a\nb c"), (2, "d\ne")])
    )
    rows = [((*doc_key, 1), 7) for doc_key in bag(corpus.select("doc", "version"))]
    sets_df = create_small_df(
        spark, rows, "place struct<doc: long, version: long, number: int>, size long"
    )
    joined_df = line_dedup._join_line_content(sets_df, corpus)
    assert get_executed_plan(joined_df).count(
        "Exchange hashpartitioning"
    ) == 2 and "Broadcast" not in get_executed_plan(joined_df)
    assert bag(joined_df.select("place.doc", "size", "content")) == bag(
        [(1, 7, "b c"), (2, 7, "e")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).count() == 0


def test_blank_documents_keep_all_lines(spark):
    cleaned = remove_similar_lines(
        make_documents_df(spark, [None, "", " \n\t", " \n\t"])
    )
    assert bag(cleaned) == bag(
        [(0, 1, 0, ""), (1, 1, 0, ""), (2, 2, 0, " \n\t"), (3, 2, 0, " \n\t")]
    )
