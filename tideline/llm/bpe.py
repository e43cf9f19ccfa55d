"""Byte-pair encoding through a lookup table of distinct words.

Texts are split into words, each distinct word of the corpus is tokenized once, and the token ids are joined back
to the word positions. Word frequencies are heavily skewed, so the join has two parts. A bounded number of the most
frequent words use a map-side broadcast join. The rest use a shuffle join and are then regrouped by document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import frugal, counts_to_offsets, slice_by_weight
from tideline.llm.columns import DOCUMENT_KEY, prepare_corpus
from tideline.llm.tokens import IDS_PER_BATCH, Tokens, batch_to_single_row
from tideline.llm.vocabulary import Vocabulary
from tideline.llm.words import BATCH_BYTES, to_ragged_bytes, hash_ranges, text_batches
from tideline.llm.workspace import Workspace
from tideline.session import setting

# Limits on the number and length of broadcast words. With token ids, the broadcast is about 40 MB, 180 MB at worst.
MAX_FREQUENT_WORDS = 2**20
MAX_FREQUENT_WORD_BYTES = 32

# A task buffers per-batch word counts up to this many entries, then aggregates and flushes them.
MAX_BUFFERED_COUNTS = 400_000

# Bytes of text that produce about one batch of token ids.
ENCODE_BATCH_BYTES = 3 * IDS_PER_BATCH

# Caps the Arrow batches sent to Python. Both the JVM and Python hold a full batch, even if a task processes it in slices.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the texts with its occurrence count, ``uses``."""

    def merge_counts(buffered_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(buffered_counts).flatten()
        words = words.dictionary_encode()
        return pa.record_batch(
            {
                "word": words.dictionary,
                "uses": np.bincount(words.indices, counts).astype(np.int64),
            }
        )

    @frugal
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for batch in text_batches(batches):
            buffered_counts.append(
                vocabulary.split(batch["text"]).flatten().value_counts()
            )
            if sum(map(len, buffered_counts)) >= MAX_BUFFERED_COUNTS:
                yield merge_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield merge_counts(buffered_counts)

    partial_counts = (
        prepare_corpus(docs)
        .select("text")
        .mapInArrow(count_partition, "word string, uses long")
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each word's token ``ids`` to the output of ``count_words``. This is the only place the tokenizer runs."""

    @frugal
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(
                pc.binary_length(batch["word"]).to_numpy(), BATCH_BYTES
            ):
                yield batch[rows].append_column(
                    "ids", vocabulary.encode(batch["word"][rows])
                )

    return count_words(docs, vocabulary).mapInArrow(
        encode_words, "word string, uses long, ids array<int>"
    )


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = to_ragged_bytes(words)
    return hash_ranges(data, offsets[:-1], offsets[1:])


class _FrequentWordIndex:
    """Hash index of the most frequent words in the word table, used as the broadcast side of the join."""

    def __init__(self, table: DataFrame, limit: int):
        self._words, self.ids = (
            column.combine_chunks()
            for column in self._head(table, limit).toArrow().columns
        )
        hashes = _hashes(self._words)
        self._rows = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._rows]

    @staticmethod
    def _head(table: DataFrame, limit: int) -> DataFrame:
        """Return up to ``limit`` of the most frequent short words. A histogram cutoff avoids ranking them all in one task."""
        short_words = table.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
        frequency_bin = F.floor(8 * F.log2("uses"))
        for bin_id, word_count in sorted(
            short_words.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            limit -= word_count
            if limit < 0:
                return short_words.filter(frequency_bin > bin_id).select("word", "ids")
        return short_words.select("word", "ids")

    def rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or -1 if absent. Hash matches are verified by comparing the words."""
        if not len(self._rows):
            return np.full(len(words), -1)
        encoded = words.dictionary_encode()
        rows = self._rows.take(
            np.searchsorted(self._hashes, _hashes(encoded.dictionary)), mode="clip"
        )
        return np.where(
            pc.equal(self._words.take(rows), encoded.dictionary), rows, -1
        ).take(encoded.indices)


def _lookup_rare_word_ids(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    table: DataFrame,
    frequent_index: Broadcast,
) -> DataFrame:
    """For each document with words missing from ``frequent_index``, return their token ids in text order as ``rare``."""

    @frugal
    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = vocabulary.split(batch["text"])
            is_rare = frequent_index.value.rows_of(words.values) < 0
            rare_words = pa.ListArray.from_arrays(
                counts_to_offsets(is_rare)[words.offsets], words.values.filter(is_rare)
            )
            yield batch.select(DOCUMENT_KEY).append_column("words", rare_words)

    words = corpus.select(*DOCUMENT_KEY, "text").mapInArrow(
        extract_rare_words, "doc long, version long, words array<string>"
    )
    occurrences = words.select(
        *DOCUMENT_KEY, F.posexplode("words").alias("position", "word")
    ).join(table.hint("merge"), "word")
    return occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias("rare")
    )


def _compress_texts(corpus: DataFrame) -> DataFrame:
    """Replace each text with its ``size`` and compressed ``packed`` bytes, since text dominates the final shuffle."""

    @frugal
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in text_batches(batches):
            compressed = [
                codec.compress(text.as_buffer(), asbytes=True) for text in batch["text"]
            ]
            with_size = batch.drop_columns("text").append_column(
                "size", pc.binary_length(batch["text"]).cast("int64")
            )
            yield with_size.append_column("packed", pa.array(compressed, pa.binary()))

    return corpus.mapInArrow(
        compress, "doc_id long, doc long, version long, size long, packed binary"
    )


def _decompress_texts(batch: pa.RecordBatch) -> pa.Array:
    codec = pa.Codec("zstd")
    payloads = zip(batch["packed"].to_pylist(), batch["size"].to_pylist())
    return pa.array(
        [codec.decompress(*payload, asbytes=True) for payload in payloads], pa.binary()
    )


def _merge_token_ids(
    words: pa.ListArray, frequent_index: _FrequentWordIndex, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Return each text's token ids, interleaving those of its frequent words with ``rare_ids`` in word order."""
    rows = frequent_index.rows_of(words.values)
    is_rare = rows < 0
    frequent_ids = frequent_index.ids.take(rows[~is_rare])
    source_indices = (
        np.where(is_rare, len(frequent_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
        - 1
    )
    ids = pa.concat_arrays([frequent_ids, rare_ids.cast(frequent_ids.type)]).take(
        source_indices
    )
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> Tokens:
    """Return ``doc_id`` and token ``ids`` for every row, identical to running the tokenizer on the full text.

    No special tokens are added, but one that appears literally in a text is encoded as its id. ``max_frequent_words``
    shifts work between the broadcast and shuffle joins and never changes the result.

    Null and empty texts have no ids. Duplicate rows, and rows with a duplicate or null id, each get their own result.
    Other columns are ignored, whatever their names, and empty input gives empty output. Texts and words are never
    truncated; the task that encodes one needs about 30 times its size in memory.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark)
    corpus = prepare_corpus(docs).withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "version": F.xxhash64("text")}
    )
    with setting(spark, ARROW_BATCH_BYTES_CONF, BATCH_BYTES):
        table = workspace.keep(build_word_table(docs, vocabulary), "words")
        frequent_index = spark.sparkContext.broadcast(
            _FrequentWordIndex(table, max_frequent_words)
        )
        rare_ids = workspace.keep(
            _lookup_rare_word_ids(corpus, vocabulary, table, frequent_index), "rare"
        )
    workspace.release(table)

    @frugal
    def assemble_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[rows]
            for b in batches
            for rows in slice_by_weight(b["size"].to_numpy(), ENCODE_BATCH_BYTES)
        ):
            ids = _merge_token_ids(
                vocabulary.split(_decompress_texts(batch)),
                frequent_index.value,
                batch["rare"].flatten(),
            )
            yield batch_to_single_row(
                batch.select(["doc_id"]).append_column("ids", ids)
            )

    joined = (
        _compress_texts(corpus)
        .join(rare_ids.hint("merge"), DOCUMENT_KEY, "left")
        .drop(*DOCUMENT_KEY)
    )
    return Tokens(
        joined.mapInArrow(
            assemble_tokens, "rows array<struct<doc_id: long, ids: array<int>>>"
        )
    )
