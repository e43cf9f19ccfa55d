import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_text,
    generate_words,
    to_text,
    split_into_words,
)
from tests.support import bag, column
from tideline.llm.network import fit_network, fit_temperature, sigmoid
from tideline.llm.quality import (
    NUM_BUCKETS,
    EMBEDDING_DIM,
    learn_word_vectors,
    pool_vectors,
    train_quality_model,
)
from tideline.llm.words import hash_words

LABELS_SCHEMA = "doc_id long, label int"


def test_classifies_held_out_documents(spark):
    rows = [
        (i, generate_low_quality_text(i) if i % 3 == 0 else generate_words(i, 60))
        for i in range(400)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_words(0, 100_000)], 1000),
        (None, rows[1][1]),
        rows[1],
    ]
    train_labels = [(i, int(i % 3 > 0)) for i in range(300)]
    labels_df = spark.createDataFrame(
        [*train_labels, (1, 1), (2, None), (None, 0), (5000, 0)], LABELS_SCHEMA
    )
    docs_df = make_documents_df(spark, rows + edge_case_rows)
    model = train_quality_model(docs_df, labels_df)

    scored_rows = model.score(docs_df).select("doc_id", "score").collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)]) >= 0.97
    assert scores[1000] == scores[1001] and scores[None] == scores[1]

    filtered_df = model.keep_good(docs_df, 0.5)
    assert filtered_df.columns == docs_df.columns
    assert bag(filtered_df.select("doc_id")) == bag(
        [doc_id] for doc_id, score in scored_rows if score >= 0.5
    )


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    texts = [f"a b {word} c d" for word in ("cat", "dog")] + ["p q fog r s"]
    vectors = learn_word_vectors(make_documents_df(spark, texts))
    cat, dog, fog = pool_vectors(pa.array(["cat", "dog", "fog"]), vectors)[
        :, :EMBEDDING_DIM
    ]
    assert cat @ dog == pytest.approx(1) and cat @ fog < 0.6
    assert (
        vectors == learn_word_vectors(make_documents_df(spark, texts).coalesce(1))
    ).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).standard_normal((3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal(20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs_df = make_documents_df(spark, texts)
    model = train_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert column(model.score(docs_df), "score") == [0.5] * len(texts)


def test_scores_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            to_text(
                generate_low_quality_text(i) if i % 3 == 0 else generate_words(i, 40)
            )
            for i in range(40)
        ),
    ]
    labels_df = spark.createDataFrame(
        [(len(EDGE_CASE_TEXTS) + i, int(i % 3 > 0)) for i in range(40)], LABELS_SCHEMA
    )
    docs_df = make_documents_df(spark, texts)
    model = train_quality_model(docs_df, labels_df)

    doc_hashes = [
        [int(hash_words(pa.array([word])).values[0]) for word in split_into_words(text)]
        for text in texts
    ]
    context_vectors = {
        word_hash % NUM_BUCKETS: np.zeros(EMBEDDING_DIM)
        for word_hashes in doc_hashes
        for word_hash in word_hashes
    }
    for word_hashes in doc_hashes:
        for pos, word_hash in enumerate(word_hashes):
            for neighbour in (
                word_hashes[max(pos - 2, 0) : pos] + word_hashes[pos + 1 : pos + 3]
            ):
                for shift, sign in ((16, 1), (40, -1)):
                    context_vectors[word_hash % NUM_BUCKETS][
                        (neighbour >> shift) % 2**16 * EMBEDDING_DIM // 2**16
                    ] += sign

    def compute_reference_score(word_hashes, net=model.network):
        vectors = [
            vec / max(math.hypot(*vec), 1)
            for vec in (
                context_vectors[word_hash % NUM_BUCKETS] for word_hash in word_hashes
            )
        ]
        vectors = vectors or [np.zeros(EMBEDDING_DIM)]
        features = [
            *np.mean(vectors, 0),
            *np.std(vectors, 0),
            math.log(len(vectors)),
            len(vectors) ** -0.5,
        ]
        inputs = (features - net.centre) / net.spread
        hidden = [
            max(sum(inputs * weights) + bias, 0)
            for weights, bias in zip(net.hidden.T, net.hidden_bias)
        ]
        return 1 / (
            1
            + math.exp(
                -(sum(hidden * net.output) + net.output_bias.item()) / net.temperature
            )
        )

    actual = dict(model.score(docs_df).select("doc_id", "score").collect())
    assert actual == pytest.approx(
        dict(enumerate(map(compute_reference_score, doc_hashes))), abs=1e-4
    )
