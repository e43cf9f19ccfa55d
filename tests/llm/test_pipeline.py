from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_packed_without_gaps,
    make_documents_df,
    replace_random_words,
    generate_low_quality_text,
    generate_words,
    to_text,
    split_into_words,
)
from tests.support import bag
from tideline.llm.queries import tokenizer_path
from tideline.sources.folders import Folder

CLEAN_ROWS = [(i, to_text(generate_words(i, 80 + i)), "ab"[i % 2]) for i in range(120)]
LOW_QUALITY_ROWS = [
    (200 + i, to_text(generate_low_quality_text(i)), "a") for i in range(60)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1].replace(" ", "\n "), "a"),
    (301, to_text(replace_random_words(CLEAN_ROWS[1][1].split(), 0, 1)), "a"),
    CLEAN_ROWS[2],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(row[0], int(row in CLEAN_ROWS)) for row in CLEAN_ROWS + LOW_QUALITY_ROWS]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_output_contains_clean_deduplicated_documents_in_target_mix(spark, folder):
    chunks = corpus_pipeline.run(spark, folder).collect()
    decode = Tokenizer.from_file(tokenizer_path()).decode
    assert_packed_without_gaps(chunks, 1024)
    word_counts = Counter()
    for chunk in chunks:
        _, text, source = CLEAN_ROWS[chunk.doc_id]
        assert decode(np.frombuffer(chunk.ids, "<u4")[:-1].tolist()) == text
        word_counts[source] += len(split_into_words(text))
    source_sizes = {
        source: sum(
            len(split_into_words(row[1])) for row in CLEAN_ROWS if row[2] == source
        )
        for source in "ab"
    }
    assert word_counts == pytest.approx(
        {
            "a": 2 * source_sizes["a"],
            "b": 1.5 * source_sizes["b"] - 0.5 * source_sizes["a"],
        },
        rel=0.01,
    )


def test_output_is_deterministic_after_shuffle_output_loss(spark, folder, monkeypatch):
    expected = bag(corpus_pipeline.run(spark, folder))
    original_write = Folder.write_rows
    lost_shuffle_ids = []
    tracker = spark._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def write_after_shuffle_loss(target, df, *args):
        """Run the DataFrame's shuffles and unregister their output, forcing the write to recompute them."""
        existing_ids = get_shuffle_ids()
        rdd = df._jdf.queryExecution().toRdd()
        for shuffle_id in get_shuffle_ids() - existing_ids:
            tracker.unregisterAllMapAndMergeOutput(shuffle_id)
            lost_shuffle_ids.append(shuffle_id)
        rebuilt_jdf = spark._jsparkSession.internalCreateDataFrame(
            rdd, df._jdf.schema(), False
        )
        original_write(target, type(df)(rebuilt_jdf, spark), *args)

    monkeypatch.setattr(Folder, "write_rows", write_after_shuffle_loss)
    assert bag(corpus_pipeline.run(spark, folder)) == expected and lost_shuffle_ids


def test_keeps_one_row_per_near_duplicate_group(spark, folder):
    text = CLEAN_ROWS[1][1]
    near_duplicate = DUPLICATE_ROWS[1][1]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, text),
            (20, text),
            (21, near_duplicate),
            (None, near_duplicate),
        ],
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, folder)
    edge_case_rows = [row for row in enumerate(EDGE_CASE_TEXTS) if row[1] != "ONE"]
    assert deduped_df.columns == docs_df.columns
    assert bag(deduped_df.select("doc_id", "text")) == bag(
        [*edge_case_rows, (20, text), (None, near_duplicate)]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    docs_df = make_documents_df(spark, [])
    result_df = stage(spark, docs_df, folder)
    assert result_df.collect() == [] and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_empty_and_very_long_texts(spark, folder, name, stage):
    long_row = (400, to_text(generate_words("long", 150_000)), "long")
    rows = [
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS,
        long_row,
        (401, None, "a"),
        (402, "", "a"),
        (None, CLEAN_ROWS[3][1], None),
    ]
    result_df = stage(spark, make_documents_df(spark, rows), folder)
    if name == "packing":
        token_counts = dict(result_df.groupBy("doc_id").sum("length").collect())
        long_token_count = len(
            Tokenizer.from_file(tokenizer_path()).encode(long_row[1]).ids
        )
        assert (
            token_counts[400],
            token_counts[401],
            token_counts[402],
            token_counts[None],
        ) == (long_token_count + 1, 1, 1, token_counts[3])
    else:
        output_rows = bag(result_df.select("doc_id", "text", "source"))
        assert (
            long_row in output_rows
            and set(output_rows) <= set(rows)
            and result_df.dtypes == make_documents_df(spark, []).dtypes
        )
        assert output_rows[402, "", "a"] == (
            0 if name == "exact_dedup" else output_rows[401, None, "a"]
        )
