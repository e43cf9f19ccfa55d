"""Pack documents into fixed-length training sequences with little padding.

``chunk_documents`` tokenizes and splits documents, ``pack_chunks`` assigns each chunk to a sequence, and
``assemble_sequences`` concatenates the token ids. Only chunk counts are collected to the driver.
"""

import os
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.hashing import row_hash
from tideline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from tideline.llm.columns import null_to_empty, rank_in_class
from tideline.llm.packing_plan import PackingStrategy, plan_packing
from tideline.llm.tokenizing import Encoder, splits_at_spaces
from tideline.llm.words import text_batches
from tideline.llm.workspace import Workspace
from tideline.operators.groups import ROW_BITS
from tideline.session import create_small_df

CONTEXT_WINDOW = 1024

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, window: int = CONTEXT_WINDOW, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows plus any shorter remainder.

    Returns ``CHUNK_SCHEMA`` rows: ``ids`` holds little-endian uint32 token ids, ``start`` is the chunk's token
    offset in the document, and ``doc_tokens`` is the document's token count. A null or empty text yields only
    ``end_id``. Every row is chunked, including duplicates and rows with a null id. Empty input gives empty
    output. ``tokenizer_path`` points to a ``tokenizers`` file, which only needs to exist on the driver.

    Other columns are ignored, regardless of name. Texts are never truncated, and a task needs roughly 30 times
    a text's size in memory.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    by_word = splits_at_spaces(tokenizer_json)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in text_batches(batches):
            encoder = encoder or Encoder(tokenizer_bc.value, by_word)
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<u4")
            doc_tokens = encoded.counts + 1
            chunk_counts = -(-doc_tokens // window)
            doc_indices = counts_to_segment_ids(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * window
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(ids, counts_to_offsets(lengths)),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def _generate_slots(
    strategies: list[PackingStrategy], first_sequence: int
) -> Iterator[tuple]:
    """Yield a ``SLOT_SCHEMA`` row per strategy and length, with the range of chunk ranks assigned to it."""
    next_rank: Counter[int] = Counter()
    for lengths, repeats in strategies:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        first_sequence += repeats


def pack_chunks(chunks: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. ``length`` must be 1 to ``window``.

    Sequence ids and the chunks within a sequence are both contiguous from 0. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all others pass through. Duplicate rows are packed separately. A full-length
    chunk gets its own sequence and is not shuffled.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    wrapped = chunks.select(
        "length", row_hash(chunks.schema).alias("hash"), F.struct("*").alias("piece")
    )
    longest_first = wrapped.sortWithinPartitions(F.desc("length")).withColumn(
        "place", F.monotonically_increasing_id()
    )
    materialized = (
        Workspace(spark)
        .keep(longest_first, "pieces")
        .withColumn("task", F.shiftright("place", ROW_BITS))
    )

    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        materialized.groupBy(
            F.when(F.col("length").between(1, window), F.col("length"))
        )
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}")
        histogram[length] = count
    full_count, histogram[window] = int(histogram[window]), 0

    # The broadcast tables are small: one row per task, one row per length, and a few slots per length.
    full_chunks = materialized.filter(F.col("length") == window)
    task_counts = dict(sorted(full_chunks.groupBy("task").count().collect()))
    task_offsets = create_small_df(
        spark,
        zip(task_counts, accumulate(task_counts.values(), initial=0)),
        "task long, first long",
    )
    packed_full = full_chunks.join(F.broadcast(task_offsets), "task").select(
        "piece.*",
        (F.col("first") + F.col("place").bitwiseAND(2**ROW_BITS - 1)).alias(
            "sequence_id"
        ),
        F.lit(0).cast("long").alias("offset"),
    )

    length_counts = create_small_df(
        spark, enumerate(histogram.tolist()), "length long, pieces long"
    )
    partial_chunks = materialized.filter(F.col("length") < window).join(
        F.broadcast(length_counts), "length"
    )
    slots = create_small_df(
        spark, _generate_slots(plan_packing(histogram), full_count), SLOT_SCHEMA
    )
    packed_partial = (
        rank_in_class(
            partial_chunks, ["length"], F.col("pieces"), F.xxhash64("hash", "place")
        )
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return packed_full.unionByName(packed_partial)


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``doc_ids``, ``lengths`` and concatenated ``ids``, in order.

    ``ids`` is padded to ``window`` with ``pad_id``, unless its length is already a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("filled")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.when(F.bit_count("filled") == 1, ids).otherwise(padded).alias("ids"),
    )
