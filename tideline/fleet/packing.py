"""Propose merges of adjacent partitions into ranges of bounded size.

This is sequential next-fit bin packing: a slot is added to the open range unless that would exceed the
limit. To avoid processing a function with many slots in a single task, slots are packed in blocks. Each
block is first summarized by its exit state for every possible entry state, a short scan per function
propagates the state through those summaries, and then all blocks are packed in parallel.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tideline.fleet.tail import with_sizes
from tideline.functions.periods import time_literal
from tideline.plans.policy import start_of_day
from tideline.sources.catalog import Catalog

SLOTS_PER_BLOCK = 4096

# A block's total pages and exit states. If the incoming range first overflows at ``reach`` additional pages,
# the block ends with an open range that starts at partition ``opened`` and contains ``filled`` pages.
BLOCK_SUMMARY_SCHEMA = "struct<pages: bigint, exits: array<struct<reach: bigint, opened: int, filled: bigint>>>"

# The range that is open at the start of a block.
ENTRY_STATE_SCHEMA = "function_id bigint, block bigint, opened int, filled bigint"

# Partial aggregates for each range that has slots in a block.
BLOCK_RANGES_SCHEMA = "array<struct<first_partition: int, last_partition: int, slots: bigint, pages: bigint>>"


def coalesce_small_partitions(
    catalog: Catalog, now: datetime, page_limit: int
) -> DataFrame:
    """Pack each function's closed slots, in order, into ranges of up to ``page_limit`` pages."""
    closed_slots = catalog.slots.where(
        F.col("boundary") <= time_literal(start_of_day(now))
    )
    return pack_ranges(with_sizes(closed_slots, catalog), page_limit)


def pack_ranges(
    slots: DataFrame, page_limit: int, slots_per_block: int = SLOTS_PER_BLOCK
) -> DataFrame:
    """Pack (``function_id``, ``partition_number``, ``pages``) rows into ranges. An oversized slot gets its own."""
    block = F.floor(F.col("partition_number") / slots_per_block).alias("block")
    blocks = slots.groupBy("function_id", block).agg(
        F.sort_array(F.collect_list(F.struct("partition_number", "pages"))).alias(
            "slots"
        )
    )
    summaries = blocks.select(
        "function_id", "block", _summarize_block(page_limit).alias("report")
    )
    blocks_with_state = blocks.join(
        _propagate_entry_states(summaries, page_limit), ["function_id", "block"], "left"
    )
    return (
        blocks_with_state.select(
            "function_id", F.inline_outer(_pack_block_ranges(page_limit))
        )
        .groupBy("function_id", "first_partition")
        .agg(
            F.expr("max(last_partition) AS last_partition"),
            F.expr("sum(slots) AS partition_count"),
            F.expr("sum(pages) AS page_count"),
        )
    )


def _summarize_block(page_limit: int) -> Column:
    """Return a column that summarizes each block as ``BLOCK_SUMMARY_SCHEMA``."""
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCK_SUMMARY_SCHEMA))

    def summarize(partition_numbers: list[int], pages: list[int]) -> tuple:
        inclusive_sum = np.cumsum(pages)
        indices = np.arange(len(pages))
        exclusive_sum = inclusive_sum - pages
        # For a range starting at each index, find where the next one starts; pointer doubling then finds the last.
        next_start = np.maximum(
            inclusive_sum.searchsorted(exclusive_sum + page_limit, side="right"),
            indices + 1,
        )
        last_start = np.where(next_start < len(pages), next_start, indices)
        for _ in range(len(pages).bit_length()):
            last_start = last_start[last_start]
        overflow_indices = indices[
            (exclusive_sum <= page_limit)
            & ((inclusive_sum > exclusive_sum) | (indices == 0))
        ]
        exit_states = [
            (
                inclusive_sum[i],
                partition_numbers[last_start[i]],
                inclusive_sum[-1] - exclusive_sum[last_start[i]],
            )
            for i in overflow_indices
        ]
        return inclusive_sum[-1], exit_states

    @F.arrow_udf(BLOCK_SUMMARY_SCHEMA)
    def summarize_udf(partition_numbers: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array(
            map(summarize, partition_numbers.to_pylist(), pages.to_pylist()), arrow_type
        )

    return summarize_udf("slots.partition_number", "slots.pages")


def _propagate_entry_states(summaries: DataFrame, page_limit: int) -> DataFrame:
    """Compute each block's entry state (``ENTRY_STATE_SCHEMA``) from the summaries of the preceding blocks."""
    arrow_type = pa.struct(to_arrow_schema(DataType.fromDDL(ENTRY_STATE_SCHEMA)))

    def scan_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_function_id = None
        for batch in batches:
            entry_states = []
            for function_id, block, summary in zip(*batch.to_pydict().values()):
                if function_id != current_function_id:
                    # Start each function over the limit so that its first slot opens a new range.
                    current_function_id, range_start, range_pages = (
                        function_id,
                        0,
                        page_limit + 1,
                    )
                entry_states.append((function_id, block, range_start, range_pages))
                exit_state = next(
                    (
                        state
                        for state in summary["exits"]
                        if range_pages + state["reach"] > page_limit
                    ),
                    None,
                )
                range_start, range_pages = (
                    (exit_state["opened"], exit_state["filled"])
                    if exit_state
                    else (range_start, range_pages + summary["pages"])
                )
            yield pa.RecordBatch.from_struct_array(pa.array(entry_states, arrow_type))

    sorted_summaries = summaries.repartition("function_id").sortWithinPartitions(
        "function_id", "block"
    )
    return sorted_summaries.mapInArrow(scan_summaries, ENTRY_STATE_SCHEMA)


def _pack_block_ranges(page_limit: int) -> Column:
    """Return a column that packs each block into ranges (``BLOCK_RANGES_SCHEMA``), given its entry state."""
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCK_RANGES_SCHEMA))

    def pack_block(
        partition_numbers: list[int],
        pages: list[int],
        range_start: int,
        range_pages: int,
    ) -> list[tuple]:
        ranges = {}
        for partition_number, slot_pages in zip(partition_numbers, pages):
            range_start, range_pages = (
                (range_start, range_pages + slot_pages)
                if range_pages + slot_pages <= page_limit
                else (partition_number, slot_pages)
            )
            _, slot_count, page_count = ranges.get(range_start, (None, 0, 0))
            ranges[range_start] = (
                partition_number,
                slot_count + 1,
                page_count + slot_pages,
            )
        return [(first_partition, *stats) for first_partition, stats in ranges.items()]

    @F.arrow_udf(BLOCK_RANGES_SCHEMA)
    def pack_block_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(pack_block, *(column.to_pylist() for column in columns)), arrow_type
        )

    return pack_block_udf("slots.partition_number", "slots.pages", "opened", "filled")
