import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    uses_python_udf,
    to_text,
)
from tests.support import get_executed_plan
from tideline.llm.secret_scan import RULES, Rule, scan_secrets, trigram_postings
from tideline.llm.trigram_query import MATCH_ALL, trigram_query

# All credentials below are fake test data.
SECRET_TEXTS = [
    'é🙂 token = "' + "0a1b" * 10 + '" and PassWd:hunter22',
    "token=token = abcdefg, secret: short, 'API_KEY': 'abc.def' apikey=abcdef",
    "AKIA" + "X" * 15 + " AKIAAKIA" + "7" * 12 + " akia" + "X" * 16,
    "f" * 23 + "g" + "f" * 24,
    "-----BEGIN TEST PRIVATE KEY-----\nQUJD\n-----END TEST PRIVATE KEY-----",
    "ghp_"
    + "Z" * 36
    + " xoxb-"
    + "1" * 12
    + " Bearer "
    + "t" * 20
    + " ftp://user:made-up@host",
    "eyJ" + "h" * 9 + ".eyJ" + "p" * 9 + "." + "s" * 9,
    "İ toKen=abcdefgh paſſword=abcdefgh",
    to_text(generate_words(0, 100_000)) + " secret=at-the-very-end",
    "token=abcdef " * 5000,
]


def collect_spans(df):
    return Counter((doc_id, tuple(map(tuple, spans))) for doc_id, spans in df.collect())


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_spans_match_brute_force_scan(spark, written_plans):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *SECRET_TEXTS], -3),
        *[(63, SECRET_TEXTS[0])] * 2,
        (63, "clean"),
        (None, SECRET_TEXTS[2]),
    ]
    result_df = scan_secrets(make_documents_df(spark, rows))
    assert collect_spans(result_df) == Counter(
        (doc_id, brute_force.find_secret_spans(text, RULES)) for doc_id, text in rows
    )
    matched_kinds = {
        span[0]
        for text in SECRET_TEXTS
        for span in brute_force.find_secret_spans(text, RULES)
    }
    assert matched_kinds == {rule.kind for rule in RULES}
    assert not uses_python_udf(*written_plans, get_executed_plan(result_df))


def test_stored_index_prefilters_documents_for_indexed_rules(spark, tmp_path):
    rules = [Rule("word", "needle"), Rule("digits", r"\d{3}")]
    trigram_postings(make_documents_df(spark, ["needle", "needed"])).write.parquet(
        str(tmp_path / "index")
    )
    result_df = scan_secrets(
        make_documents_df(spark, ["needle 123"] * 2),
        rules,
        spark.read.parquet(str(tmp_path / "index")),
    )
    assert collect_spans(result_df) == Counter(
        [(0, (("word", 0, 6), ("digits", 7, 10))), (1, (("digits", 7, 10),))]
    )


def test_handles_only_unindexed_rules_and_empty_input(spark):
    result_df = scan_secrets(
        make_documents_df(spark, ["a É"]), [Rule("capital", r"\p{Lu}")]
    )
    assert collect_spans(result_df) == {(0, (("capital", 2, 3),)): 1}
    assert scan_secrets(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)?", "[a[bc]]def", r"\Qabc\E", "äöü", "(?iu)kss"],
)
def test_pattern_without_required_trigrams_yields_match_all(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_trigram_query_requires_pattern_literals():
    query = trigram_query("(?i)api_?key.*(left|right)")
    assert matches_query("APIKEY right", query) and matches_query("left api_key", query)
    assert not matches_query("api key left", query) and not matches_query(
        "apikey", query
    )


TEXTS = st.lists(st.sampled_from(["a", "b", "Ab", "abc", " "]), max_size=8).map("".join)
PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "Ab", "abc", "[ab]", "[^a]", ".", r"\b"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"])
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.lists(TEXTS, min_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    assert all(matches_query(text, query) for text in texts if re.search(pattern, text))
