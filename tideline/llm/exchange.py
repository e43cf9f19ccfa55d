"""Shuffle billions of small integer records, packed into one compressed block per batch and shard.

A shingle or an anchor takes a few bytes, and would cost ten times that as a separate row. A batch is never
split into more than ``FAN_OUT`` blocks, or blocks would shrink to single records as the corpus grows. With more shards
than that, records are routed by shard group, and each additional shuffle subdivides the groups.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import find_runs, mix64
from tideline.llm.words import text_batches
from tideline.llm.workspace import shuffle_partitions

BLOCK_SCHEMA = "shard int, records long, block binary"

# Average number of records that one task sorts in memory.
SHARD_RECORDS = 1_000_000

# A mark (one key occurrence in ``repeated_keys``) uses as much memory as this many plain records.
RECORDS_PER_MARK = 2.5

RESULT_BATCH_ROWS = 20_000

FAN_OUT = 1024

# A key that occurs at least this many times in one batch is spread across all shards.
HOT_KEY_THRESHOLD = 16


def estimate_shard_count(corpus: DataFrame, marks_per_byte: float) -> int:
    """Estimate the number of shards needed for the marks (key occurrences) extracted from ``corpus``."""
    text_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return shard_count_for_records(
        corpus, text_bytes * marks_per_byte * RECORDS_PER_MARK
    )


def shard_count_for_records(rows: DataFrame, records: float) -> int:
    return max(
        shuffle_partitions(rows.sparkSession), math.ceil(records / SHARD_RECORDS)
    )


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard using its upper 32 bits."""
    return (
        ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    ).view(np.int64)


def pack_records(shard: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack records of 64-bit fields into ``BLOCK_SCHEMA`` rows. XOR delta encoding makes repeated values nearly free."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    table = np.stack([field[order].astype(np.int64, copy=False) for field in fields])
    starts, counts = find_runs(shard[order])
    codec, blocks = pa.Codec("zstd", 1), []
    for start, count in zip(starts, counts):
        deltas = table[:, start : start + count].copy()
        deltas[:, 1:] ^= table[:, start : start + count - 1]
        byte_planes = (
            deltas.view(np.uint8).reshape(len(fields), count, 8).transpose(0, 2, 1)
        )
        blocks.append(codec.compress(byte_planes.tobytes(), asbytes=True))
    shards = shard[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"shard": shards, "records": counts, "block": pa.array(blocks, pa.binary())}
    )


def unpack_records(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Yield the records of each block as an array with ``width`` rows, one per field."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for count, block in zip(
            batch["records"].to_pylist(), batch["block"].to_pylist()
        ):
            byte_planes = np.frombuffer(
                codec.decompress(block, width * count * 8), np.uint8
            ).reshape(width, 8, count)
            deltas = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)
            yield np.bitwise_xor.accumulate(deltas.reshape(width, count), axis=1)


def _pack_by_shard_group(
    group_size: int, shard: np.ndarray, *fields: np.ndarray
) -> pa.RecordBatch:
    return (
        pack_records(shard, *fields)
        if group_size == 1
        else pack_records(shard // group_size, shard, *fields)
    )


def pack_for_shuffle(
    shards: int, shard: np.ndarray, *fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into blocks that ``apply_per_shard`` routes to each record's ``shard``, out of ``shards`` in total."""
    return _pack_by_shard_group(math.ceil(shards / FAN_OUT), shard, *fields)


def _regroup_blocks(blocks: DataFrame, group_size: int, width: int) -> DataFrame:
    """Repack records into groups of ``group_size`` shards. Adaptive execution spreads each input group over many tasks."""

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for records in unpack_records(batches, 1 + width):
            buffer.append(records)
            count += records.shape[1]
            if count >= SHARD_RECORDS:
                yield _pack_by_shard_group(group_size, *np.hstack(buffer))
                buffer, count = [], 0
        if buffer:
            yield _pack_by_shard_group(group_size, *np.hstack(buffer))

    return (
        blocks.hint("rebalance", FAN_OUT, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(repack, BLOCK_SCHEMA)
    )


def apply_per_shard(
    blocks: DataFrame,
    shards: int,
    width: int,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle blocks from ``pack_for_shuffle`` by shard and apply ``func`` to each shard's records, one row per field."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = np.hstack(
            [np.empty((width, 0), np.int64), *unpack_records(batches, width)]
        )
        if records.size:
            yield from pa.table(func(records)).to_batches(RESULT_BATCH_ROWS)

    group_size = math.ceil(shards / FAN_OUT)
    while group_size > 1:
        group_size = math.ceil(group_size / FAN_OUT)
        blocks = _regroup_blocks(blocks, group_size, width)
    return blocks.repartitionById(shards, "shard").mapInArrow(process_shard, schema)


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each record ``(key, doc, version, at, ...)``, return its key's count and the index of the key's earliest record."""
    order = np.argsort(records[0])
    _, counts = find_runs(records[0][order])
    duplicates = order[np.repeat(counts > 1, counts)]
    starts, counts = find_runs(records[0][duplicates])
    is_earliest = np.ones(len(duplicates), bool)
    for field in (*records[1:4, duplicates], duplicates):
        group_min = np.minimum.reduceat(
            np.where(is_earliest, field, np.iinfo(np.int64).max), starts
        )
        is_earliest &= field == np.repeat(group_min, counts)
    key_counts = np.ones(len(order), np.int64)
    earliest = np.arange(len(order))
    key_counts[duplicates], earliest[duplicates] = np.repeat(counts, counts), np.repeat(
        duplicates[is_earliest], counts
    )
    return key_counts, earliest


def repeated_keys(
    corpus: DataFrame,
    extract_marks: Callable[[pa.Array], Sequence[np.ndarray]],
    extra_cols: Sequence[str],
    shards: int,
) -> DataFrame:
    """Return the marks (key occurrences) whose 64-bit key appears more than once across the texts of ``corpus``.

    For a batch of texts, ``extract_marks`` returns each mark's key, row and position, followed by its ``extra_cols``.
    The result has ``key``, ``doc``, ``version``, ``at``, the extra columns, and the key's earliest occurrence as
    ``first_doc``, ``first_version`` and ``first_at``.

    For a hot key in a batch, only the earliest occurrence goes to the key's shard; the rest are known duplicates and
    are spread across shards. All are flagged ``crowded``, and the minimum ``first_*`` among them is the true earliest.
    """
    columns = ["key", "doc", "version", "at", *extra_cols]

    def partition_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            keys, rows, *mark_fields = extract_marks(batch["text"])
            doc_keys = batch["doc"].to_numpy()[rows], batch["version"].to_numpy()[rows]
            records = np.stack([keys.view(np.int64), *doc_keys, *mark_fields])
            key_counts, earliest = _group_by_key(records)
            is_hot = key_counts >= HOT_KEY_THRESHOLD
            indices = np.arange(len(keys))
            # Rehash because keys may not be uniformly distributed: a MinHash value is almost always small.
            key_shard = hash_to_shard(mix64(keys.view(np.uint64)), shards)
            yield pack_for_shuffle(
                shards,
                np.where(is_hot & (earliest != indices), indices % shards, key_shard),
                *records,
                is_hot,
            )

    def find_duplicates(records: np.ndarray) -> pa.RecordBatch:
        key_counts, earliest = _group_by_key(records)
        duplicates = np.flatnonzero((key_counts > 1) | (records[-1] > 0))
        mark_cols = {name: field[duplicates] for name, field in zip(columns, records)}
        first_cols = {
            f"first_{name}": field[earliest[duplicates]]
            for name, field in zip(columns[1:4], records[1:4])
        }
        return pa.record_batch(
            mark_cols | first_cols | {"crowded": records[-1][duplicates] > 0}
        )

    schema = ", ".join(
        f"{name} long" for name in [*columns, "first_doc", "first_version", "first_at"]
    )
    # Hot-key routing depends on batch contents, so sort to make a retried task produce the same batches.
    blocks = (
        corpus.select("doc", "version", "text")
        .sortWithinPartitions("doc", "version")
        .mapInArrow(partition_marks, BLOCK_SCHEMA)
    )
    return apply_per_shard(
        blocks, shards, len(columns) + 1, find_duplicates, f"{schema}, crowded boolean"
    )
