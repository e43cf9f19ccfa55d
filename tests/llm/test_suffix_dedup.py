import io
import os
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    to_text,
)
from tideline.llm import bwt
from tideline.llm.suffix_dedup import MAX_ANCHOR_SEGMENTS, remove_repeated_bytes
from tideline.llm.words import to_ragged_bytes

PASSAGE = to_text(generate_words("passage", 90))
LONG_TEXT = to_text(generate_words("long", 30_000))
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{to_text(generate_words(n, 20))} {PASSAGE[n : 3 * n + 70]} {to_text(generate_words(-n, 20))}"
        for n in range(60)
    ),
    *(
        to_text(replace_random_words(generate_words("copied", 200), n, n % 4))
        for n in range(12)
    ),
    *(
        f"<{LONG_TEXT[:100]}>{LONG_TEXT[200:299]}|",
        LONG_TEXT,
        LONG_TEXT[70_000:] + LONG_TEXT[:9000],
    ),
    *(
        "a" * 100,
        "a" * 99,
        "a" * 350,
        "größe🙂" * 40,
        "ü" + "ß" * 49 + "ä",
        "ü" + "ß" * 49 + "ö",
    ),
    *(PASSAGE[::-1][:60], PASSAGE[::-1][60:130], PASSAGE[::-1][:130]),
]


def collect_results(df):
    return Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


BYTE_STRINGS = st.text("ab", max_size=9).map(str.encode) | st.binary(max_size=4)


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=8), st.integers(1, 40))
@example([bytes(range(256)) * 2, bytes(300)], 500)
def test_suffix_index_matches_sorted_suffixes_for_any_chunk_size(strings, chunk_rows):
    ragged_bytes = to_ragged_bytes(pa.array(strings, pa.binary()))
    with patch.object(bwt, "CHUNK_ROWS", chunk_rows):
        index = bwt.build_suffix_index(ragged_bytes, (io.BytesIO(), io.BytesIO()))
    strings_with_offsets = zip(strings, ragged_bytes.offsets)
    suffixes = sorted(
        (string[i:], -len(string), offset + i)
        for string, offset in strings_with_offsets
        for i in range(len(string))
    )
    texts = [b"", *(text for text, *_ in suffixes)]
    assert index.starts.tolist() == [start for *_, start in suffixes]
    assert index.common.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(texts, texts[1:])
    ]


@pytest.mark.parametrize(
    ("width", "max_anchor_segments"), [(100, MAX_ANCHOR_SEGMENTS), (100, 2), (13, 50)]
)
def test_removed_bytes_match_brute_force_regardless_of_anchor_skew(
    spark, width, max_anchor_segments
):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, TEXTS), width, max_anchor_segments
    )
    assert collect_results(result_df) == Counter(
        brute_force.dedup_repeated_bytes(enumerate(TEXTS), width)
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [(None, "abcd!"), (5, "abcd"), (5, "abcd"), (5, "wxyz"), (-2, "?wxyz")]
    assert collect_results(
        remove_repeated_bytes(make_documents_df(spark, rows), 4)
    ) == {
        (None, 5, ((0, 4),), b"!"): 1,
        (5, 4, (), b"abcd"): 2,
        (5, 4, ((0, 4),), b""): 1,
        (-2, 5, (), b"?wxyz"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
