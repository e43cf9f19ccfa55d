"""Sample documents that resemble a target corpus using importance resampling on hashed n-grams (Xie et al., 2023).

N-grams from both corpora are hashed into the same small set of buckets. A document's weight is the sum of the
target-to-corpus log probability ratios of its n-grams' buckets. Adding Gumbel noise and taking the top scores samples
without replacement in proportion to the importance weights. Logs are stored as integer thousandths, so sums are exact.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import counts_to_offsets
from tideline.llm.columns import DOCUMENT_KEY, prepare_corpus, null_to_empty
from tideline.llm.hashed_ngrams import ngram_buckets
from tideline.llm.regular_sampling import rank_rows
from tideline.llm.words import text_batches
from tideline.llm.workspace import Workspace

# Fixed-point scale factor for log ratios, weights and scores, which are all natural logarithms.
SCALE = 1000


class NgramFeatures(NamedTuple):
    """Feature hashing settings: word n-grams of length 1 to ``longest`` in ``buckets`` buckets; see ``ngram_buckets``."""

    longest: int = 3
    buckets: int = 10_000


def count_buckets(
    texts: DataFrame, features: NgramFeatures = NgramFeatures()
) -> np.ndarray:
    """Count the n-grams in the ``text`` column by hash bucket. Each task emits one partial count per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in text_batches(batches):
            for ngrams in ngram_buckets(batch["text"], *features):
                counts += np.bincount(ngrams.values, minlength=features.buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "hits": counts[nonzero_buckets]}
        )

    partial_counts = texts.select(null_to_empty("text").alias("text")).mapInArrow(
        count_partition, "bucket long, hits long"
    )
    counts = np.zeros(features.buckets, np.int64)
    for bucket, hits in partial_counts.groupBy("bucket").sum("hits").collect():
        counts[bucket] = hits
    return counts


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio, with add-one smoothing."""
    corpus = corpus_counts + 1
    target = target_counts + 1
    ratios = (target * float(corpus.sum())) / (corpus * float(target.sum()))
    return np.floor(SCALE * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: NgramFeatures = NgramFeatures()
) -> DataFrame:
    """Return ``doc_id``, the ``DOCUMENT_KEY`` columns, ``n_words``, ``n_features`` and ``weight`` (summed log ratios) per row."""
    key_columns = ["doc_id", *DOCUMENT_KEY]

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            counts, weight = [], 0
            for ngrams in ngram_buckets(batch["text"], *features):
                counts.append(ngrams.counts)
                weight += np.diff(
                    counts_to_offsets(log_ratios.take(ngrams.values))[ngrams.offsets]
                )
            metrics = {
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": weight,
            }
            yield pa.record_batch({name: batch[name] for name in key_columns} | metrics)

    schema = ", ".join(
        f"{name} long" for name in [*key_columns, "n_words", "n_features", "weight"]
    )
    return (
        prepare_corpus(docs)
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(compute_partition_weights, schema)
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return scaled Gumbel noise derived deterministically from ``seed`` and ``doc_id``."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), null_to_empty(doc_id.cast("string"))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null unless sampled) for each row of ``docs``.

    Samples the top-scoring fraction ``share`` of the rows with at least ``min_words`` words, rounding the count down.
    ``target`` only needs a ``text`` column; if it contains no words, its bucket distribution is uniform.

    Null and empty texts have no features and a weight of 0. Ties are broken by ascending id. A null id gets the same
    noise as an empty string and sorts last among ties. Duplicate rows are counted and ranked separately. Other
    columns are ignored regardless of their names, and empty input returns no rows. Each text is processed in full
    by a single task, which needs about 30 times the text's size in memory.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share to draw lies between 0 and 1, not at {share}")
    log_ratios = bucket_log_ratios(
        count_buckets(docs, features), count_buckets(target, features)
    )
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    is_eligible = F.col("n_words") >= min_words
    scored = compute_importance_weights(docs, log_ratios, features).withColumn(
        "score", score
    )
    scored, num_eligible = Workspace(docs.sparkSession).keep_counting(
        scored, "scores", is_eligible
    )

    ranked = rank_rows(
        scored.filter(is_eligible).withColumn("lag", -F.col("score")),
        ["lag", *DOCUMENT_KEY],
    )
    is_sampled = F.col("rank") <= int(Fraction(str(share)) * num_eligible)
    all_rows = ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
    return all_rows.select(
        "doc_id",
        "n_features",
        "weight",
        "score",
        F.when(is_sampled, F.col("rank")).alias("rank"),
    )


def filter_sampled(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Return the unmodified rows of ``docs`` whose id was selected by ``resample``. Rows with a null id are excluded."""
    return docs.join(
        resampled.filter("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi"
    ).select(docs.columns)
