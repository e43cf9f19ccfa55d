"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. The directory
doubles until every overfull bucket is split, so each bucket is a key range that one task can process.
Splitting cannot separate duplicates of one text, so a bucket they fill gets overflow pages instead, each
processed independently. Hash collisions are resolved by chaining: only byte-identical texts are duplicates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.columns import null_to_empty
from tideline.llm.workspace import Workspace, shuffle_partitions
from tideline.operators.groups import skew_safe_join, with_group_totals
from tideline.session import create_small_df

# The broadcast directory has at most 2 ** MAX_DEPTH slots. Overflow pages absorb any further load.
MAX_DEPTH = 20

# Extra splits beyond what a uniform load needs, so that few other keys share a bucket with a hot key.
EXTRA_DEPTH = 3

BUCKETS_PER_TASK = 4

# Per-row size in addition to the text, so that empty texts also count toward bucket capacity.
ROW_OVERHEAD_BYTES = 256

# Matches whitespace runs that are not already a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

ENTRY_KEY = ["page", "key", "chain"]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return F.regexp_replace(null_to_empty(text), IRREGULAR_WHITESPACE_PATTERN, " ")


def grow_directory(loads: list[int], capacity: int) -> list[tuple[int, int, int]]:
    """Return ``(slot, bucket, pages)`` for each directory slot, given the load of each key range at maximum depth."""
    depth, local_depths = 0, [0]
    while True:
        width = len(loads) >> depth
        slot_loads = [
            sum(loads[start : start + width]) for start in range(0, len(loads), width)
        ]
        if width == 1 or max(slot_loads) <= capacity:
            break
        local_depths = [
            local_depth + (load > capacity)
            for local_depth, load in zip(local_depths, slot_loads)
            for _ in range(2)
        ]
        depth += 1
    return [
        (
            slot,
            slot >> (depth - local_depth) << (depth - local_depth),
            max(1, math.ceil(load / capacity)),
        )
        for slot, (local_depth, load) in enumerate(zip(local_depths, slot_loads))
    ]


def _directory_slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - depth)


def _fit_directory(
    docs: DataFrame, key_of: Callable[[Column], Column], bucket_bytes: int | None
) -> list[tuple]:
    num_buckets = BUCKETS_PER_TASK * shuffle_partitions(docs.sparkSession)
    depth = min(MAX_DEPTH, num_buckets.bit_length() + EXTRA_DEPTH)
    texts = docs.select(normalize_whitespace("text").alias("text"))
    histogram = texts.groupBy(_directory_slot(key_of(F.col("text")), depth)).agg(
        F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)
    )
    bytes_by_slot = dict(histogram.collect())
    capacity = bucket_bytes or sum(bytes_by_slot.values()) // num_buckets + 1
    return grow_directory(
        [bytes_by_slot.get(slot, 0) for slot in range(1 << depth)], capacity
    )


@dataclass(frozen=True)
class TextIndex:
    """Index that maps each document to the ``(page, key, chain)`` entry for its text.

    ``pages`` has one row per document; the first row of each entry also stores the original ``row``.
    ``overflow`` holds, for each entry on an overflow page, the aggregates for its text across all pages.
    """

    pages: DataFrame
    overflow: DataFrame

    def _resolved(self, pages: DataFrame) -> DataFrame:
        overflow_rows = pages.filter("overflows").drop("keep_id", "group_size")
        merged = skew_safe_join(overflow_rows, self.overflow, ENTRY_KEY).withColumn(
            "kept", F.col("kept") & F.col("leads")
        )
        return pages.filter("NOT overflows").unionByName(merged.drop("leads"))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row."""
        digest = F.lower(F.hex("digest")).alias("text_sha256")
        return self._resolved(self.pages).select(
            "doc_id", "keep_id", "group_size", "kept", digest
        )

    def distinct_rows(self) -> DataFrame:
        """Return the deduplicated rows with all their columns unchanged."""
        return self._resolved(self.pages.filter("kept")).filter("kept").select("row.*")


def build_text_index(
    docs: DataFrame,
    bucket_bytes: int | None = None,
    key_of: Callable[[Column], Column] = F.xxhash64,
) -> TextIndex:
    """Index ``docs`` by whitespace-normalized text, shuffling the rows once.

    Exactly one row is kept per distinct text: the one with the smallest ``doc_id``, nulls last.
    Duplicate rows each count toward ``group_size``, and one of them is kept. Null and empty texts
    are equal. Empty input gives an empty index. ``bucket_bytes`` defaults to a size that gives a few buckets
    per shuffle partition; neither it nor the 64-bit hash function ``key_of`` changes the result.

    Other columns may have any name. Texts are never truncated; the task that reads one needs
    a few times its size in memory.
    """
    spark = docs.sparkSession
    text = normalize_whitespace("row.text")
    workspace = Workspace(spark)
    slots = _fit_directory(docs, key_of, bucket_bytes)
    directory = F.broadcast(
        create_small_df(spark, slots, "slot long, bucket long, pages long")
    )
    partitioned = (
        docs.select("doc_id", F.struct("*").alias("row"))
        .withColumn("key", key_of(text))
        .withColumn("slot", _directory_slot(F.col("key"), len(slots).bit_length() - 1))
        .join(directory, "slot", "left")
        .withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages"))
        .repartition("bucket", "page")
        .withColumn("text", text)
    )
    chain_window = Window.partitionBy("key", "bucket", "page").orderBy("text")
    dedup_window = Window.partitionBy("key", "bucket", "page", "text").orderBy(
        F.asc_nulls_last("doc_id")
    )
    entries = partitioned.withColumns(
        {
            "kept": F.row_number().over(dedup_window) == 1,
            "keep_id": F.first("doc_id").over(dedup_window),
            "group_size": F.count("*").over(
                dedup_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).withColumns(
        {
            "chain": F.dense_rank().over(chain_window),
            "overflows": F.col("pages") > 1,
            "digest": F.unhex(F.sha2("text", 256)),
            "row": F.when(F.col("kept"), F.col("row")),
        }
    )
    pages = workspace.keep(entries.drop("slot", "pages", "text"), "text_index")

    candidates = pages.filter("overflows AND kept").select(
        *ENTRY_KEY, "doc_id", "group_size", text.alias("text")
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "page")
    ).alias("first")
    overflow = with_group_totals(
        candidates, ["key", "text"], first_doc, F.sum("group_size").alias("copies")
    ).select(
        *ENTRY_KEY,
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("first.page") == F.col("page")).alias("leads"),
    )
    return TextIndex(pages, workspace.keep(overflow, "overflow"))
