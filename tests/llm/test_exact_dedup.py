import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    uses_python_udf,
    to_text,
)
from tests.support import bag, get_executed_plan
from tideline.llm.exact_dedup import grow_directory, build_text_index

LONG_TEXT = to_text(generate_words(0, 200_000))
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a  b",
            "a\t\r\nb",
            "a b ",
            "a b",
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT,
        ]
    ),
    *((100 + i, to_text(generate_words(i % 70, 12))) for i in range(100)),
    *((300 + i, "a third  of" + " " * (1 + i % 3) + "all rows") for i in range(60)),
    *[(-5, "repeated row")] * 3,
    (None, "a b"),
    (None, "no id"),
    (None, "no  id"),
    (3, "another text under one id"),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def colliding(text):
    return F.shiftleft(F.xxhash64(text), 62)


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_bytes": 1000}, {"bucket_bytes": 4000, "key_of": colliding}],
)
def test_groups_match_brute_force_regardless_of_bucketing(spark, settings):
    assert bag(
        build_text_index(make_documents_df(spark, ROWS), **settings).groups()
    ) == Counter(brute_force_dedup(ROWS))


def test_retained_rows_are_unchanged(spark):
    docs = make_documents_df(
        spark,
        [(2, "a b"), (1, "a \n b"), (1, "a \n b"), (4, ""), (3, None), (None, "c")],
    )
    deduped_df = build_text_index(docs).distinct_rows()
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df.select("doc_id", "text")) == bag(
        [(1, "a \n b"), (3, None), (None, "c")]
    )


def test_hot_key_is_spread_across_overflow_pages(spark, written_plans):
    index = build_text_index(
        make_documents_df(
            spark, [to_text(generate_words(i * (i % 3 > 0), 9)) for i in range(3000)]
        )
    )
    assert (
        index.pages.groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 200
    )
    assert not uses_python_udf(*written_plans, get_executed_plan(index.groups()))


def test_directory_doubles_and_splits_only_overflowing_buckets():
    assert grow_directory([1, 1, 1, 1], 4) == [(0, 0, 1)]
    assert grow_directory([1, 1, 3, 9], 4) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 1),
        (3, 3, 3),
    ]


def test_empty_input_builds_empty_index(spark):
    index = build_text_index(make_documents_df(spark, []))
    assert index.groups().count() == index.distinct_rows().count() == 0
