"""Predefined corpus queries over a snapshot folder with the tables ``documents``, ``labels`` and ``benchmark``."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.bpe import encode_texts
from tideline.llm.exact_dedup import build_text_index
from tideline.llm.fingerprints import match_documents
from tideline.llm.jaccard_join import jaccard_components
from tideline.llm.line_dedup import remove_similar_lines
from tideline.llm.mixing import cyclic_weights, plan_mix
from tideline.llm.packing import chunk_documents, pack_chunks
from tideline.llm.quality import QualityModel, train_quality_model
from tideline.llm.resampling import resample
from tideline.llm.secret_scan import BASE_RULES, scan_secrets
from tideline.llm.substring_dedup import remove_repeated_passages
from tideline.llm.suffix_dedup import remove_repeated_bytes
from tideline.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"

# Minimum score for a high-quality document. Set below 0.5 because dropping good text costs more than keeping junk.
QUALITY_THRESHOLD = 0.3

# Data mix settings: round-robin source weights, target size as a multiple of the corpus, and maximum copies per text.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer file path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split used to evaluate the classifier. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_classifier(docs: DataFrame, folder: str) -> QualityModel:
    """Train a classifier on ``docs`` using the quality labels in ``folder``, excluding the holdout split."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return train_quality_model(
        docs,
        labels.filter(~is_held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def load_reference_sql(query: Callable) -> str | None:
    """Load the DuckDB SQL file named after ``query``, if any. Only queries fully expressible in SQL have one."""
    path = Path(__file__).with_name(f"{query.__name__}.sql")
    return path.read_text() if path.exists() else None


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in 1,024-token training sequences, with a checksum of its token ids."""
    chunks = chunk_documents(read_documents(spark, sf_dir), tokenizer_path())
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and representative of each document's exact-duplicate group, ignoring whitespace differences."""
    return build_text_index(read_documents(spark, sf_dir)).groups()


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_documents(spark, sf_dir))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that have at least 80% word overlap with an earlier line from each text."""
    return remove_similar_lines(read_documents(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the credential spans in each document, with match counts and a digest for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes in each document that repeat an earlier 100-byte sequence, and hash the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of a passage in an earlier text."""
    return remove_repeated_passages(read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with round-robin source weights of 3, 1, 2."""
    docs = read_documents(spark, sf_dir)
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label, and its holdout flag."""
    docs = read_documents(spark, sf_dir)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return (
        fit_quality_classifier(docs, sf_dir)
        .score(docs)
        .select("doc_id", is_held_out().alias("held_out"), "score", predicted)
    )


def fingerprint_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each document to an earlier one with at least 75% spot signature overlap, if one exists."""
    return match_documents(read_documents(spark, sf_dir))


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if it is in the 5% sample."""
    return resample(
        read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    vocabulary = Vocabulary.load(tokenizer_path())
    decoded = encode_texts(read_documents(spark, sf_dir), vocabulary).decode(vocabulary)
    return decoded.withColumn("in_brackets", F.to_json("ids").cast("binary")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.substring("in_brackets", 2, F.length("in_brackets") - 2), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
