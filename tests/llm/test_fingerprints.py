import re
from itertools import pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    jaccard,
    generate_words,
    uses_python_udf,
    to_text,
)
from tests.support import bag, get_executed_plan
from tideline.llm.fingerprints import (
    ANCHORS,
    STOP_WORDS,
    SpotSigs,
    compare_texts,
    match_documents,
)
from tideline.session import create_small_df

COMMON_WORDS = {
    "w1": "the",
    "w2": "of",
    "w3": "A",
    "w4": "und",
    "w5": "is,",
    "w6": "été",
}


def generate_article(seed, count):
    return [COMMON_WORDS.get(word, word) for word in generate_words(seed, count)]


def brute_force(text, chain_length=3, spot_distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content = [word for word in words if word not in ANCHORS + STOP_WORDS]
    spots, content_offset = [], 0
    for word in words:
        content_offset += word not in ANCHORS + STOP_WORDS
        spots += [(word, content_offset)] * (word in ANCHORS)
    for start, end in pairwise([0, *(i for _, i in spots), len(content)]):
        spots += [
            (content[i], i + 1)
            for i in range(start, end)
            if i >= start + 32 or len(content) - 32 <= i < 32
        ]
    chain_span = chain_length * spot_distance
    return {
        (word, *content[i + spot_distance - 1 : i + chain_span : spot_distance])
        for word, i in spots
    } or {text or ""}


@pytest.mark.parametrize("shape", [{}, {"chain_length": 2, "spot_distance": 2}])
def test_fingerprints_and_similarity_match_brute_force(spark, shape):
    texts = [
        *EDGE_CASE_TEXTS,
        "of and",
        "?!",
        "the",
        "no anchor here at all",
        to_text(generate_article(0, 40_000)),
    ]
    texts += [
        to_text(replace_random_words(generate_article(0, 50 * i), i, 4 * i))
        for i in range(1, 9)
    ]
    texts += [
        to_text(generate_words(0, 90)),
        to_text(generate_words(0, 45) + generate_article(1, 45)),
    ]
    pairs = [*zip(texts, texts), *zip(texts, texts[1:])]
    df = create_small_df(spark, pairs, "text string, other string").selectExpr(
        "*", "1 AS fingerprint", "2 AS near_other"
    )
    compared = compare_texts(df, {"other": "other"}, floor=0.1, spots=SpotSigs(**shape))
    for row in compared.collect():
        text_sigs = brute_force(row.text, **shape)
        other_sigs = brute_force(row.other, **shape)
        assert re.fullmatch("[0-9a-f]+", row.fingerprint) and len(
            row.fingerprint
        ) == 8 * len(text_sigs)
        assert (row.fingerprint == row.other_fingerprint) == (text_sigs == other_sigs)
        assert row.near_other == (
            jaccard(text_sigs, other_sigs)
            if jaccard(text_sigs, other_sigs) >= 0.1
            else 0
        )
    assert not uses_python_udf(get_executed_plan(compared))


def test_fingerprint_ignores_leading_navigation_menu(spark):
    text = to_text(generate_article(1, 200))
    df = create_small_df(
        spark,
        [(text, f"Home | News | Log in\n{text.upper()}")],
        "text string, page string",
    )
    assert compare_texts(df, {"page": "page"}).first().near_page == 1


@pytest.mark.parametrize("anchor", ["the", ""])
def test_appending_one_word_yields_near_duplicate_at_any_length(spark, anchor):
    def make_text(seed, count):
        return to_text(
            [
                f"{anchor * (position % 4 == 0)} w{seed}x{position}"
                for position in range(count)
            ]
        )

    pairs = [
        (make_text(count, count), make_text(count, count + 1))
        for count in range(24, 72)
    ]
    compared = compare_texts(
        create_small_df(spark, pairs, "text string, longer string"),
        {"longer": "longer"},
    )
    assert min(row.near_longer for row in compared.collect()) >= 0.75
    matches = match_documents(
        make_documents_df(spark, [make_text(0, 32), make_text(0, 33)])
    )
    assert bag(matches) == bag([(0, False, None), (1, True, 0)])


def test_adding_one_word_to_anchorless_span_yields_near_duplicate_at_any_length(spark):
    def make_text(count):
        return to_text(
            [
                *(f"the a{n} b{n} c{n} d{n}" for n in range(20)),
                *(f"x{n}" for n in range(count)),
                "is end",
            ]
        )

    pairs = create_small_df(
        spark,
        [(make_text(count), make_text(count + 1)) for count in range(100)],
        "text string, longer string",
    )
    assert (
        min(
            row.near_longer
            for row in compare_texts(pairs, {"longer": "longer"}).collect()
        )
        >= 0.75
    )


def test_match_documents_agrees_with_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            to_text(replace_random_words(generate_article(n % 9, 150 + n), n, n % 7))
            for n in range(90)
        ),
    ]
    signatures = list(map(brute_force, texts))
    matches = match_documents(
        make_documents_df(spark, [*texts, (8, texts[8]), (None, texts[8])])
    ).collect()
    assert bag(row for row in matches if row.doc_id in (8, None)) == bag(
        [(8, False, None)] * 2 + [(None, True, 8)]
    )
    for doc_id, is_copy, match_id in (row for row in matches if row.doc_id is not None):
        similar_ids = [
            other
            for other in range(doc_id)
            if jaccard(signatures[doc_id], signatures[other]) >= 0.75
        ]
        assert is_copy == bool(similar_ids) and match_id in (similar_ids or [None])
    assert (
        len(matches) == len(texts) + 2 and 20 < sum(row.is_copy for row in matches) < 80
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_texts(make_documents_df(spark, []), {}).count()
        == match_documents(make_documents_df(spark, [])).count()
        == 0
    )
