"""Test the built-in corpus queries on a snapshot against reference SQL or brute-force implementations."""

import hashlib
import shutil
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.support import assert_packed_without_gaps, jaccard, split_into_words
from tests.support import assert_same_rows, bag
from tideline.llm import queries
from tideline.llm.fingerprints import SpotSigs
from tideline.llm.secret_scan import Rule

# Simplified base rules: match character runs of any length, then filter by minimum length.
PLAIN_RULES = [
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_texts_by_id(folder):
    documents = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    assert_same_rows(
        query(spark, folder).toArrow(),
        connection.sql(queries.load_reference_sql(query)).to_arrow_table(),
    )


def test_packed_pieces(spark, folder):
    encode = brute_force.load_reference_encoder(queries.tokenizer_path())
    chunks = queries.packed_pieces(spark, folder).collect()
    ids_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text in read_texts_by_id(folder).items()
    }
    assert bag(chunk[:5] for chunk in chunks) == bag(
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            zlib.crc32(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 1024)
    )
    assert sum(
        map(len, ids_by_doc.values())
    ) > 0.98 * 1024 * assert_packed_without_gaps(chunks, 1024)


def test_deduplicated_lines(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    expected = brute_force.dedup_similar_lines(read_texts_by_id(folder).items(), 0.8)
    assert bag(queries.deduplicated_lines(spark, folder)) == bag(expected)


def test_secret_spans(spark, folder):
    texts = read_texts_by_id(folder)
    rows = queries.secret_spans(spark, folder).collect()
    for row in rows:
        spans = brute_force.find_secret_spans(texts[row.doc_id], PLAIN_RULES)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(",".join(formatted_spans).encode()),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)


def test_repeated_bytes(spark, folder):
    assert bag(queries.repeated_bytes(spark, folder)) == bag(
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in brute_force.dedup_repeated_bytes(
            read_texts_by_id(folder).items(), 100
        )
    )


def test_deduplicated_passages(spark, folder):
    rows = {
        row.doc_id: row
        for row in queries.deduplicated_passages(spark, folder).collect()
    }
    seen_passages, seen_shingles = set(), set()
    for doc_id, text in read_texts_by_id(folder).items():
        words = [word.lower() for word in split_into_words(text)]
        removed = brute_force.span_positions(rows[doc_id].spans)
        num_repeated_shingles = 0
        for start in range(len(words) - 4):
            passage = hash(tuple(words[start : start + 50]))
            shingle = tuple(words[start : start + 5])
            assert (
                passage not in seen_passages
                or start + 50 > len(words)
                or removed >= set(range(start, start + 50))
            )
            num_repeated_shingles += shingle in seen_shingles
            seen_passages.add(passage)
            seen_shingles.add(shingle)
        assert num_repeated_shingles >= 20 or not removed


def test_source_mix(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    sampled_by_source = Counter()
    sizes = {
        doc_id: len(split_into_words(text))
        for doc_id, text in read_texts_by_id(folder).items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    for row in rows:
        assert row.taken <= 2 * row.size
        sampled_by_source[row.source] += row.taken
    targets = brute_force.compute_mix_targets(
        {row.source: row.source_size for row in rows}, budget=1.5
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_by_source == pytest.approx(targets, rel=0.005)


def test_quality_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, folder, tmp_path
):
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        >= 0.95
    )

    shutil.copy(f"{folder}/documents.parquet", tmp_path)
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert bag(queries.quality_scores(spark, str(tmp_path))) == bag(rows)


def test_importance_sample(spark, folder):
    target_texts = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    sample_df = queries.importance_sample(spark, folder)
    assert {dtype for _, dtype in sample_df.dtypes} == {"bigint"}
    assert bag(sample_df) == bag(
        brute_force.importance_sample(
            list(read_texts_by_id(folder).items()), target_texts, percent=5
        )
    )


def test_token_round_trip(spark, folder):
    encode = brute_force.load_reference_encoder(queries.tokenizer_path())
    assert bag(queries.token_round_trip(spark, folder)) == bag(
        (
            doc_id,
            len(ids := encode(text)),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in read_texts_by_id(folder).items()
    )


def test_fingerprint_matches_agree_with_all_pairs_comparison(spark, folder):
    signatures_df = queries.read_documents(spark, folder).select(
        "doc_id", SpotSigs().signatures("text")
    )
    signature_sets = {
        doc_id: set(signatures) for doc_id, signatures in signatures_df.collect()
    }
    actual = queries.fingerprint_matches(spark, folder).collect()
    for doc_id, is_copy, match_id in actual:
        similar_ids = [
            other_id
            for other_id in signature_sets
            if other_id < doc_id
            and jaccard(signature_sets[doc_id], signature_sets[other_id]) >= 0.75
        ]
        assert is_copy == bool(similar_ids) and match_id in (similar_ids or [None])
    assert len(actual) == len(signature_sets) and any(row.is_copy for row in actual)
