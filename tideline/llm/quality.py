"""A text quality classifier that feeds random-indexing word vectors, pooled per document, to a small network.

In random indexing, each word has a sparse *index vector* derived from its hash, and its *context vector*
is the sum of the index vectors of all its neighbours in the corpus. The sums are order-independent, so a
single unsupervised pass gives similar vectors to words used in similar contexts. Words are hashed into
``NUM_BUCKETS`` shared vectors, which keeps the model size fixed regardless of the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import counts_to_segment_ids, find_runs
from tideline.llm.columns import null_to_empty
from tideline.llm.exchange import BLOCK_SCHEMA, pack_records, unpack_records
from tideline.llm.network import Network, fit_network
from tideline.llm.words import hash_words, text_batches
from tideline.llm.workspace import shuffle_partitions

NUM_BUCKETS = 1 << 16
EMBEDDING_DIM = 48

# Number of words on each side of a word that form its context window.
CONTEXT_WORDS = 2

# Features per document: the mean and standard deviation of its word vectors, plus two word count features.
NUM_FEATURES = 2 * EMBEDDING_DIM + 2

POOLING_BATCH_SIZE = 4096


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_BUCKETS - 1)).view(np.int64)


def _accumulate_context_vectors(sums: np.ndarray, texts: pa.Array) -> None:
    """Add the neighbours' index vectors, each with one +1 and one -1, to each word's context vector in ``sums``."""
    words = hash_words(texts)
    row_offsets = _hash_to_bucket(words.values) * EMBEDDING_DIM
    doc_indices = counts_to_segment_ids(words.counts)
    for shift, sign in ((16, 1), (40, -1)):
        columns = (
            (words.values >> np.uint64(shift)).view(np.int64) & 0xFFFF
        ) * EMBEDDING_DIM >> 16
        for distance in range(1, CONTEXT_WORDS + 1):
            signs = sign * (doc_indices[distance:] == doc_indices[:-distance])
            np.add.at(sums, row_offsets[distance:] + columns[:-distance], signs)
            np.add.at(sums, row_offsets[:-distance] + columns[distance:], signs)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit-length vector per hash bucket from all words in ``docs``. Unused buckets get a zero vector."""
    num_shards = shuffle_partitions(docs.sparkSession)

    def pack_sums(sums: np.ndarray) -> pa.RecordBatch:
        indices = np.flatnonzero(sums)
        return pack_records(indices * num_shards // len(sums), indices, sums[indices])

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(NUM_BUCKETS * EMBEDDING_DIM, np.int64)
        for batch in text_batches(batches):
            _accumulate_context_vectors(sums, batch["text"])
        yield pack_sums(sums)

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(NUM_BUCKETS * EMBEDDING_DIM, np.int64)
        for indices, values in unpack_records(batches, 2):
            sums[indices] += values
        return sums

    partial_sums = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        sum_contexts, BLOCK_SCHEMA
    )
    totals = partial_sums.repartitionById(num_shards, "shard").mapInArrow(
        lambda blocks: [pack_sums(merge_sums(blocks))], BLOCK_SCHEMA
    )
    vectors = (
        merge_sums(totals.toArrow().to_batches())
        .reshape(NUM_BUCKETS, EMBEDDING_DIM)
        .astype(np.float32)
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool all of each text's word vectors into ``NUM_FEATURES`` features."""
    words = hash_words(texts)
    buckets = _hash_to_bucket(words.values)
    doc_indices = counts_to_segment_ids(words.counts)
    sums, square_sums = np.zeros((2, len(texts), EMBEDDING_DIM))
    for start in range(0, len(buckets), POOLING_BATCH_SIZE):
        batch_doc_indices = doc_indices[start : start + POOLING_BATCH_SIZE]
        batch_vectors = vectors[buckets[start : start + POOLING_BATCH_SIZE]].astype(
            np.float64
        )
        for run_start, run_length in zip(*find_runs(batch_doc_indices)):
            doc_vectors = batch_vectors[run_start : run_start + run_length]
            sums[batch_doc_indices[run_start]] += np.einsum("ij->j", doc_vectors)
            square_sums[batch_doc_indices[run_start]] += np.einsum(
                "ij,ij->j", doc_vectors, doc_vectors
            )
    counts = np.maximum(words.counts, 1)[:, None]
    std_devs = np.sqrt(np.maximum(square_sums / counts - (sums / counts) ** 2, 0))
    return np.hstack([sums / counts, std_devs, np.log(counts), counts**-0.5]).astype(
        np.float32
    )


@dataclass(frozen=True)
class QualityModel:
    vectors: Broadcast
    network: Network

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the probability that each text is of high quality.

        The score depends only on the text. Null and empty texts are both scored as texts with no words.
        """
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            batches = text_batches([pa.record_batch({"text": texts})])
            scores = [
                network.probabilities(pool_vectors(batch["text"], vectors.value))
                for batch in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]).round(9))

        return docs.withColumn(column, predict_probability(null_to_empty("text")))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
        scored = self.score(docs.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("score") >= threshold).select("row.*")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> QualityModel:
    """Learn word vectors from all of ``docs``, and train the network on ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_training_rows`` labelled documents, sampled by a hash of their ids, are collected to the driver
    for training. Null labels and labels of unknown documents are ignored. Multiple labels for a document are
    resolved by majority vote, with ties counting as 1. Duplicate rows yield a single training example. With no
    labelled documents, every text scores 0.5.

    Other columns are ignored, regardless of name. Texts are never truncated, and a task needs roughly 30 times
    a text's size in memory.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            features = [
                row.tobytes() for row in pool_vectors(batch["text"], vectors.value)
            ]
            yield batch.drop_columns("text").append_column(
                "features", pa.array(features, pa.binary())
            )

    sample_key = F.xxhash64("doc_id")
    majority_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).alias("label"))
    )
    sampled_labels = F.broadcast(
        majority_labels.orderBy(sample_key).limit(max_training_rows)
    )
    examples = (
        docs.select(F.col("doc_id").cast("long"), null_to_empty("text").alias("text"))
        .join(sampled_labels, "doc_id")
        .mapInArrow(featurize, "doc_id long, label boolean, features binary")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .withColumn("lot", sample_key)
        .toArrow()
        .sort_by("lot")
    )
    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy().astype(np.float64))
    )
