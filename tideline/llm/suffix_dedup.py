"""Exact byte-level substring deduplication using suffix arrays.

A *window* is any ``width`` consecutive bytes of one text. A single suffix array over the whole corpus cannot be
distributed, but equal windows can be partitioned to the same task: each window's *anchor* is its minimizer (the
short substring with the smallest hash), and adjacent windows with the same anchor form a *segment*.

1. Drop segments whose anchor is unique. They contain no duplicate window, so their bytes are never shuffled.
2. Deduplicate identical segments, keeping the earliest, so that many copies cost no more to index than one.
3. Index segments that may share a window together, using ``bwt``. Suffixes with a common prefix of ``width``
   bytes are equal windows. The earliest of each run is a first occurrence, as is any window with no candidate match.
4. Every other window in the segments remaining after step 1 is a duplicate.
"""

import io
import tempfile
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    to_binary_array,
    odd_multipliers,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    rows_of,
    find_runs,
)
from tideline.llm.bwt import build_suffix_index
from tideline.llm.columns import DOCUMENT_KEY, prepare_corpus, let
from tideline.llm.exchange import estimate_shard_count, repeated_keys
from tideline.llm.words import RaggedArray, to_ragged_bytes, hash_ranges, text_batches
from tideline.llm.workspace import Workspace, shuffle_partitions
from tideline.operators.groups import union_all

# ``lead`` is the anchor's offset within ``bytes``, and ``at`` is the segment's offset within the text.
SEGMENT_SCHEMA = "doc long, version long, at long, lead long, bytes binary"
FIRST_OCCURRENCE_SCHEMA = "doc long, version long, at long, windows long"
POSITION_COLUMNS = [*DOCUMENT_KEY, "at"]

# Target number of segments indexed per block, and the maximum that one anchor may contribute to a block.
BLOCK_SEGMENTS = 1500
MAX_ANCHOR_SEGMENTS = 20_000

# Number of values a task processes per chunk, sized to fit in the CPU cache.
STRIDE = 1 << 15


def _anchor_length(width: int) -> int:
    """Return the largest power of two that is at most a third of the window width (minimum 1)."""
    return 1 << (max(1, width // 3).bit_length() - 1)


def _find_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor position for each window of ``data``, choosing the leftmost on ties."""
    anchor_length = _anchor_length(width)
    hashes = data.astype(np.uint32)
    multipliers = odd_multipliers(anchor_length.bit_length()).astype(np.uint32)
    for level in range(anchor_length.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * multipliers[level] + hashes[1 << level :]
    minimizers = (hashes * multipliers[-1]).astype(np.int64) << 31 | np.arange(
        len(hashes)
    )
    covered = 1
    while step := min(covered, width - anchor_length + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return minimizers & (2**31 - 1)


def _find_segments(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor hash, row, offset in the text, window count and anchor offset."""
    data, offsets = to_ragged_bytes(texts)
    anchors = np.full(len(data), -1, np.int32)
    for start in range(0, len(data) - width + 1, STRIDE):
        chunk_anchors = _find_anchors(data[start : start + STRIDE + width - 1], width)
        anchors[start : start + len(chunk_anchors)] = chunk_anchors + start
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    anchors[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
    starts, window_counts = find_runs(anchors)
    starts, window_counts = (
        starts[anchors[starts] >= 0],
        window_counts[anchors[starts] >= 0],
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    anchors = anchors[starts].astype(np.int64)
    keys = hash_ranges(data, anchors, anchors + _anchor_length(width))
    return keys, rows, starts - offsets[rows], window_counts, anchors - starts


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``SEGMENT_SCHEMA`` rows for each text's candidate segments.

    Each value in ``suspects`` packs the segment offset, window count and anchor offset into 32, 16 and 16 bits.
    """
    for batch in text_batches(batches):
        data, offsets = to_ragged_bytes(batch["text"])
        candidates = batch["suspects"].flatten().to_numpy()
        candidate_rows = rows_of(batch["suspects"])
        for start in range(0, len(candidates), STRIDE // 4):
            packed, rows = (
                candidates[start : start + STRIDE // 4],
                candidate_rows[start : start + STRIDE // 4],
            )
            positions = packed >> 32
            lengths = (packed >> 16 & 0xFFFF) + width - 1
            segment_bytes = to_binary_array(
                data[concat_ranges(offsets[rows] + positions, lengths)],
                counts_to_offsets(lengths),
            )
            doc_keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                doc_keys
                | {"at": positions, "lead": packed & 0xFFFF, "bytes": segment_bytes}
            )


def _deduplicate_segments(segments: DataFrame, anchor_length: int) -> DataFrame:
    key = F.xxhash64(
        F.substring("bytes", (F.col("lead") + 1).cast("int"), anchor_length)
    ).alias("key")
    earliest = segments.groupBy(key, "lead", "bytes").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("place")
    )
    return earliest.select("key", "lead", "bytes", "place.*")


def _split_segments(segments: DataFrame, width: int, max_windows: int) -> DataFrame:
    """Split segments into parts of at most ``max_windows`` windows, each anchored on the bytes its windows all cover.

    Split points are at fixed distances from the previous anchor, so equal windows still get equal anchors.
    """
    last_window_expr = f"length(bytes) - {width}"
    part_indices_expr = f"sequence((lead - ({last_window_expr})) div {max_windows}, lead div {max_windows})"
    parts = segments.withColumn("part", F.explode(F.expr(part_indices_expr)))
    anchored = parts.withColumn("anchor", F.col("lead") - F.col("part") * max_windows)
    return anchored.withColumn(
        "first", F.greatest(F.col("anchor") - max_windows + 1, F.lit(0))
    ).selectExpr(
        *DOCUMENT_KEY,
        "at + first AS at",
        "anchor - first AS lead",
        f"substring(bytes, int(first) + 1, int(least(anchor, {last_window_expr}) - first) + {width}) AS bytes",
    )


def _split_hot_anchors(
    segments: DataFrame, width: int, max_segments: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate segments and split those with hot anchors until none remain. A single window is its own anchor."""
    max_windows = width - _anchor_length(width) + 1
    completed = []
    segments, segment_count = workspace.keep_counting(
        _deduplicate_segments(segments, _anchor_length(width)), "segments"
    )
    max_segments = min(
        max_segments,
        max(segment_count // shuffle_partitions(segments.sparkSession), BLOCK_SEGMENTS),
    )
    while max_windows > 1:
        key_counts = segments.groupBy("key").count()
        hot_keys, hot_key_count = workspace.keep_counting(
            key_counts.filter(F.col("count") > max_segments), "crowded"
        )
        if not hot_key_count:
            break
        completed.append(segments.join(hot_keys, "key", "left_anti"))
        max_windows = max(1, max_windows // 8)
        parts = _split_segments(
            segments.join(hot_keys, "key", "left_semi"), width, max_windows
        )
        segments = workspace.keep(
            _deduplicate_segments(parts, width - max_windows + 1), "segments"
        )
    return union_all([*completed, segments])


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``BLOCK_SEGMENTS`` duplicate-key rows, never splitting a key."""
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        starts, counts = find_runs(pending["key"].to_numpy())
        candidate_offsets = counts_to_offsets(counts * (counts > 1))[:-1]
        boundaries = np.append(
            starts[find_runs(candidate_offsets // BLOCK_SEGMENTS)[0]], starts[-1]
        )
        yield from (
            pending[start:end]
            for start, end in zip(boundaries, boundaries[1:])
            if start < end
        )
        pending = pending[starts[-1] :]
    if pending:
        yield pending


def _candidate_duplicate_ranges(
    segments: RaggedArray, keys: np.ndarray, anchor_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each segment, the range of its windows that may also occur in another segment of the block.

    Segments that share an anchor are split as in ``_split_segments``. A part is a candidate if its longer anchor
    is also shared.
    """
    step, window_counts, (_, key_counts) = (
        max(1, width // 6),
        segments.counts - width + 1,
        find_runs(keys),
    )
    first_parts = (anchor_offsets - window_counts + 1) // step
    part_counts = np.where(
        np.repeat(key_counts > 1, key_counts),
        anchor_offsets // step - first_parts + 1,
        0,
    )
    rows = counts_to_segment_ids(part_counts)
    anchors = anchor_offsets[rows] - step * concat_ranges(first_parts, part_counts)
    starts = segments.offsets[rows] + anchors
    unique_hashes = np.unique_all(
        hash_ranges(segments.values, starts, starts + width - step + 1)
    )
    is_shared = unique_hashes.counts[unique_hashes.inverse_indices] > 1
    range_starts = window_counts.copy()
    range_ends = np.zeros_like(window_counts)
    np.minimum.at(
        range_starts, rows[is_shared], np.maximum(anchors[is_shared] - step + 1, 0)
    )
    np.maximum.at(range_ends, rows[is_shared], anchors[is_shared] + 1)
    return range_starts, np.clip(range_ends, range_starts, window_counts)


def _first_occurrence_runs(
    strings: RaggedArray, width: int, files: tuple[BinaryIO, BinaryIO]
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and length of each run of windows that have not occurred earlier."""
    suffixes = build_suffix_index(strings, files)
    first_positions = np.sort(
        np.minimum.reduceat(suffixes.starts, np.flatnonzero(suffixes.common < width))
    )
    rows = np.searchsorted(strings.offsets, first_positions, "right") - 1
    is_full_window = first_positions + width <= strings.offsets[rows + 1]
    first_positions = first_positions[is_full_window]
    rows = rows[is_full_window]
    starts, window_counts = find_runs(
        first_positions - np.arange(len(first_positions)), rows
    )
    return (
        rows[starts],
        first_positions[starts] - strings.offsets[rows[starts]],
        window_counts,
    )


def _first_occurrences_in_block(
    block: pa.Table, width: int, files: tuple[BinaryIO, BinaryIO]
) -> pa.RecordBatch:
    """Return ``FIRST_OCCURRENCE_SCHEMA`` rows for the windows in a block's segments that have not occurred earlier."""
    segments = to_ragged_bytes(block["bytes"].combine_chunks())
    keys, anchor_offsets, docs, versions, positions = (
        block[name].to_numpy() for name in ["key", "lead", *POSITION_COLUMNS]
    )
    range_starts, range_ends = _candidate_duplicate_ranges(
        segments, keys, anchor_offsets, width
    )
    all_rows = np.arange(len(block))
    runs = [
        (all_rows, np.zeros_like(range_starts), range_starts),
        (all_rows, range_ends, segments.counts - width + 1 - range_ends),
    ]
    if len(candidates := np.flatnonzero(range_starts < range_ends)):
        candidates = candidates[
            np.lexsort((positions[candidates], versions[candidates], docs[candidates]))
        ]
        lengths = (range_ends - range_starts)[candidates] + width - 1
        candidate_bytes = segments.values[
            concat_ranges(
                segments.offsets[candidates] + range_starts[candidates], lengths
            )
        ]
        rows, starts, window_counts = _first_occurrence_runs(
            RaggedArray(candidate_bytes, counts_to_offsets(lengths)), width, files
        )
        runs.append(
            (candidates[rows], range_starts[candidates[rows]] + starts, window_counts)
        )
    rows, starts, window_counts = np.hstack(runs)
    first_occurrences = {
        "doc": docs[rows],
        "version": versions[rows],
        "at": positions[rows] + starts,
        "windows": window_counts,
    }
    return pa.record_batch(first_occurrences).filter(window_counts > 0)


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], width: int, folder: str | None
) -> Iterator[pa.RecordBatch]:
    open_temp_file = (
        partial(tempfile.TemporaryFile, dir=folder) if folder else io.BytesIO
    )
    with open_temp_file() as file_a, open_temp_file() as file_b:
        for block in _rebatch_by_key(batches):
            yield _first_occurrences_in_block(block, width, (file_a, file_b))


def _covered_spans(boundaries: Column, width: int) -> Column:
    """Sort ``boundaries``, pair them into [start, end) window ranges and return the merged byte spans they cover."""

    def merge_spans(spans: Column) -> Column:
        starts = F.filter(
            spans["start"],
            lambda start, i: (i == 0) | (start > F.get(spans, i - 1)["end"]),
        )
        ends = F.filter(
            spans["end"],
            lambda end, i: F.coalesce(end < F.get(spans, i + 1)["start"], F.lit(True)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def pair_boundaries(sorted_boundaries: Column) -> Column:
        def to_span(boundary: Column, i: Column) -> Column:
            span = F.struct(
                boundary.alias("start"),
                (F.get(sorted_boundaries, i + 1) + width - 1).alias("end"),
            )
            return F.when(
                (i % 2 == 0) & (boundary < F.get(sorted_boundaries, i + 1)), span
            )

        return let(
            F.array_compact(F.transform(sorted_boundaries, to_span)), merge_spans
        )

    return let(F.sort_array(F.coalesce(boundaries, F.array())), pair_boundaries)


def _bytes_outside_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    chunks = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(chunks, "").cast("binary")


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, max_anchor_segments: int = MAX_ANCHOR_SEGMENTS
) -> DataFrame:
    """Remove duplicate byte sequences of at least ``width`` bytes, returning one row per input row.

    Each row has ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the ``kept`` bytes.

    A byte of a UTF-8 encoded text is removed if it lies in a window that also occurs earlier, either in a
    document with a smaller id or earlier in the same text, including overlapping occurrences. Span boundaries may
    fall inside a multi-byte character. Null and empty texts have no bytes. Duplicate rows are treated as one
    document and get the same result; rows with a null id are ordered last; different texts with the same id are
    ordered deterministically. Empty input gives empty output.

    Each task stores its index files in ``spark.checkpoint.dir`` if that is a mounted directory, otherwise in
    memory. ``max_anchor_segments`` bounds the work per task and does not affect the result.

    Other columns are ignored, whatever their names. Each text is loaded in full by a single task, which needs
    about 30 times the text's size in memory, and more for a long run of a single character.
    """
    if not 0 < width < 2**16:
        raise ValueError(f"a window has 1 to 65535 bytes, not {width}")
    workspace = Workspace(docs.sparkSession)
    corpus = prepare_corpus(docs)
    shards = estimate_shard_count(corpus, 2 / (width - _anchor_length(width) + 2))
    repeated_anchors = repeated_keys(
        corpus, partial(_find_segments, width=width), ["windows", "lead"], shards
    )
    packed_segments = F.expr(
        "array_distinct(collect_list(shiftleft(at, 32) | shiftleft(windows, 16) | lead)) AS suspects"
    )
    candidates = workspace.keep(
        repeated_anchors.groupBy(DOCUMENT_KEY).agg(packed_segments), "suspects"
    )

    segments = (
        corpus.drop("doc_id")
        .join(candidates, DOCUMENT_KEY)
        .mapInArrow(partial(_extract_segments, width=width), SEGMENT_SCHEMA)
    )
    first_occurrences = (
        _split_hot_anchors(segments, width, max_anchor_segments, workspace)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(
                _find_first_occurrences, width=width, folder=workspace.mounted_path
            ),
            FIRST_OCCURRENCE_SCHEMA,
        )
    )

    # First occurrences lie within candidate segments, so sorting the boundaries of both and pairing them
    # gives the duplicate ranges.
    start_expr = "int(shiftright(it, 32))"
    window_count_expr = "int(shiftright(it, 16) & 65535)"
    candidate_bounds_expr = f"flatten(transform(suspects, it -> array({start_expr}, {start_expr} + {window_count_expr}))) AS edges"
    first_occurrence_bounds_expr = "array(int(at), int(at + windows)) AS edges"
    boundaries = candidates.selectExpr(*DOCUMENT_KEY, candidate_bounds_expr).union(
        first_occurrences.selectExpr(*DOCUMENT_KEY, first_occurrence_bounds_expr)
    )
    boundaries_by_doc = boundaries.groupBy(DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("edges")).alias("edges")
    )
    spans = workspace.keep(
        boundaries_by_doc.select(
            *DOCUMENT_KEY, _covered_spans(F.col("edges"), width).alias("spans")
        ),
        "spans",
    )
    workspace.release_all_but(spans)
    return (
        corpus.join(spans, DOCUMENT_KEY, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            "spans",
            let(
                F.col("text").cast("binary"),
                lambda content: _bytes_outside_spans(content, F.col("spans")),
            ).alias("kept"),
        )
    )
