"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the snapshot directory. All stages except
the last return rows from their input without modifying them.

Every stage treats null text as empty, processes text of any length without truncation, accepts extra columns
with any name, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tideline.llm import queries
from tideline.llm.exact_dedup import build_text_index
from tideline.llm.jaccard_join import jaccard_components
from tideline.llm.mixing import cyclic_weights, mix_documents
from tideline.llm.packing import chunk_documents, pack_chunks
from tideline.llm.selection import keep_group_representatives
from tideline.llm.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and the snapshot's labels, then drop the documents it rejects.

    Null and empty texts are scored like any other. If no document has a label, all are kept.
    """
    return queries.fit_quality_classifier(docs, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id. Null text counts as empty."""
    return build_text_index(docs).distinct_rows()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """One row, that with the smallest id, of each group of near duplicates. Rows without words or an id stay."""
    return keep_group_representatives(docs, jaccard_components(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times so that every source, including null, meets its target share of words."""
    return mix_documents(
        docs,
        cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
        queries.MAX_COPIES,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicate and empty ones, and assign each chunk a sequence position."""
    return pack_chunks(chunk_documents(docs, queries.tokenizer_path()))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a snapshot and return the packed chunks. Each stage's output is materialized as Parquet."""
    workspace = Workspace(spark)
    docs = queries.read_documents(spark, sf_dir)
    for stage_index, (name, stage) in enumerate(STAGES):
        docs, previous_docs = workspace.keep(stage(spark, docs, sf_dir), name), docs
        if stage_index:
            workspace.release(previous_docs)
    return docs
