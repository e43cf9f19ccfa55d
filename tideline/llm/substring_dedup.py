"""Passage-level deduplication: remove exact and near duplicates of earlier passages.

A *passage* is any ``passage_words`` consecutive words, represented by its shingles. For each of several hash
functions, ``build_compact_windows`` groups the passages of a text that share a MinHash *signature* into a window.

1. Pair each window with the earliest window of its signature, so each copy yields only one candidate pair.
2. Use an interval join to find the passages that have a candidate pair under enough hash functions.
3. Verify those passages by exact comparison with each of their candidate sources.
4. Compare the remaining *unmatched* passages with all other earlier windows of their signatures, using
   ``aligned_search``. Identical build-side windows are deduplicated, and a hot signature is split into tiles
   that are cross joined.

Exact duplicates are never missed. If none of a duplicate's pairs points to its original, every signature of that
original was itself seen earlier, so such passages are also matched against each other by content hash.
Exact duplicates within a single text need no signatures and are removed locally, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.aligned_search import meets_jaccard_threshold, find_earlier_matches
from tideline.llm.arrays import (
    to_binary_array,
    merge_intervals,
    odd_multipliers,
    counts_to_offsets,
    concat_ranges,
    rows_of,
    find_runs,
)
from tideline.llm.columns import DOCUMENT_KEY, prepare_corpus, threshold_to_fraction
from tideline.llm.compact_windows import (
    build_compact_windows,
    find_covered_intervals,
    split_unique_and_repeated_ranges,
)
from tideline.llm.exchange import (
    RECORDS_PER_MARK,
    estimate_shard_count,
    repeated_keys,
    shard_count_for_records,
)
from tideline.llm.words import to_ragged_bytes, find_words, hash_shingles, text_batches
from tideline.llm.workspace import Workspace
from tideline.operators.groups import skew_safe_join, with_group_totals

# Texts are processed in pages of this many passages, so that row size does not grow with text length.
PASSAGES_PER_PAGE = 256

# Approximate number of windows per tile when searching within one signature.
TILE_WINDOWS = 8192

# Only used to estimate the shuffle size.
BYTES_PER_WORD = 6

PAGE_KEY = [*DOCUMENT_KEY, "page"]
SOURCE_PAGE_KEY = [f"source_{name}" for name in PAGE_KEY]

# A candidate pair: the passages in [``start``, ``end``) may duplicate the source's passages at offset ``shift`` words.
PAIR_COLUMNS = [*PAGE_KEY, "source_doc", "source_version", "shift", "start", "end"]

# Either a verified word span (``source_doc`` is set) or a passage to match by shingle hash (``content`` is set).
# If both are null, the row is a range of unmatched passages.
MATCH_COLUMNS = ["doc", "version", "start", "end", "source_doc", "content"]

# A window centred on shingle ``at``. ``seeks`` is 1 on the probe side and 0 on the build side.
# ``start`` and ``end`` are passage offsets within the window's context (the surrounding shingles).
WINDOW_COLUMNS = ["at", "signature", "seeks", "start", "end"]

CLEANED_SCHEMA = """doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>,
    source_ids array<long>, text string"""


def _long_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


@dataclass(frozen=True)
class _PassageMatcher:
    """Executor-side passage matching logic. ``width`` is the number of shingles per passage."""

    shingle_words: int
    width: int
    threshold: Fraction
    hashes: int
    votes: int

    @property
    def words(self) -> int:
        return self.width + self.shingle_words - 1

    def signatures(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each window's signature, row, centre, hash index and distances back to its first and last passage."""
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        windows, (unique_ranges, _) = [], split_unique_and_repeated_ranges(
            shingles, offsets, self.width
        )
        hashes = np.empty_like(shingles)
        high_bits = np.empty(len(shingles), np.uint32)
        for hash_index, multiplier in enumerate(odd_multipliers(self.hashes)):
            np.right_shift(
                np.multiply(shingles, multiplier, out=hashes),
                32,
                out=high_bits,
                casting="unsafe",
            )
            left, centre, right = build_compact_windows(
                high_bits, *unique_ranges, self.width
            )
            back_offsets = np.minimum(centre - left, self.width - 1), np.maximum(
                centre + self.width - right, 0
            )
            windows.append(
                np.stack(
                    [
                        hashes[centre].view(np.int64),
                        centre,
                        np.full_like(centre, hash_index),
                        *back_offsets,
                    ]
                )
            )
        windows = np.hstack(windows)
        keys, centres, *extra_columns = windows.take(
            np.argsort(windows[1], kind="stable"), axis=1
        )
        rows = np.searchsorted(offsets, centres, "right") - 1
        return [keys, rows, centres - offsets[rows], *extra_columns]

    def join_intervals(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs that cover a passage with enough votes, one per page, source and shift.

        Passages with enough votes are appended as self-pairs of their page, and a second time if they have every vote.
        """
        columns = [
            np.stack([batch[name].to_numpy() for name in [*PAIR_COLUMNS, "hash"]])
            for batch in batches
        ]
        table = np.hstack([np.empty((len(PAIR_COLUMNS) + 1, 0), np.int64), *columns])
        table = table[:, np.lexsort(table[::-1])]
        table = table[:-1, find_runs(*table)[0]]
        page_rows, counts = find_runs(*table[:3])

        # Map all pages onto one axis, padded so that intervals from different pages never touch.
        page_offsets = (
            2 * np.arange(len(counts)) - table[2, page_rows]
        ) * PASSAGES_PER_PAGE
        starts, ends = table[-2:] + np.repeat(page_offsets, counts)
        unanimous_starts, unanimous_ends = find_covered_intervals(
            starts, ends, self.hashes
        )
        voted_starts, voted_ends = find_covered_intervals(starts, ends, self.votes)
        first = np.searchsorted(voted_ends, starts, "right")
        last = np.searchsorted(voted_starts, ends) - 1
        hits = np.flatnonzero(first <= last)
        group_starts, _ = find_runs(*table[:-2, hits])
        starts = np.minimum.reduceat(
            np.maximum(starts[hits], voted_starts[first[hits]]), group_starts
        )
        ends = np.maximum.reduceat(
            np.minimum(ends[hits], voted_ends[last[hits]]), group_starts
        )

        self_starts = np.append(voted_starts, unanimous_starts)
        self_ends = np.append(voted_ends, unanimous_ends)
        self_pages = table[:3, page_rows[self_starts // (2 * PASSAGES_PER_PAGE)]]
        self_pairs = np.vstack(
            [
                self_pages,
                self_pages[:2],
                np.zeros_like(self_starts),
                self_starts,
                self_ends,
            ]
        )
        pairs = np.hstack(
            [np.vstack([table[:-2, hits[group_starts]], starts, ends]), self_pairs]
        )
        pairs[-2:] -= page_offsets[pairs[-2] // (2 * PASSAGES_PER_PAGE)]
        yield pa.record_batch(dict(zip(PAIR_COLUMNS, pairs)))

    def cut_pages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the 32-bit shingle hashes for the passages of the requested ``pages``, clipped to the end of the text."""
        for batch in text_batches(batches):
            shingles, offsets = hash_shingles(batch["text"], self.shingle_words)
            pages, rows = batch["pages"].flatten().to_numpy(), rows_of(batch["pages"])
            starts = offsets[rows] + pages * PASSAGES_PER_PAGE
            counts = np.clip(
                offsets[rows + 1] - starts, 0, PASSAGES_PER_PAGE + self.width - 1
            )
            packed_shingles = to_binary_array(
                shingles[concat_ranges(starts, counts)].astype(np.uint32),
                counts_to_offsets(counts),
            )
            doc_keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                doc_keys | {"page": pages, "shingles": packed_shingles}
            ).filter(counts >= self.width)

    def _passages(self, shingles: bytes) -> np.ndarray:
        """Return a sliding-window view of a page's shingles, with one row per passage."""
        return np.ndarray(
            (len(shingles) // 4 - self.width + 1, self.width),
            np.uint32,
            shingles,
            strides=(4, 4),
        )

    def _shared_words(
        self, passages: np.ndarray, source_passages: np.ndarray
    ) -> np.ndarray:
        """Return two rows: the start and end word offsets of each passage's match with its source passage."""
        is_equal = passages == source_passages
        return np.stack(
            [is_equal.argmax(axis=1), self.words - is_equal[:, ::-1].argmax(axis=1)]
        )

    def _overhanging(
        self, passages: np.ndarray, shingles: bytes, source_start: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the spans of passages that align beyond the source's bounds but match its nearest boundary passage."""
        source_passages = self._passages(shingles)
        positions = source_start + np.arange(len(passages))
        nearest = np.clip(positions, 0, len(source_passages) - 1)
        max_overhang = int(self.width * (1 - self.threshold) / (1 + self.threshold))
        overhanging = np.flatnonzero(
            (positions != nearest) & (np.abs(positions - nearest) <= max_overhang)
        )
        if len(overhanging) and len(
            similar := overhanging[
                meets_jaccard_threshold(
                    passages[overhanging],
                    source_passages[nearest[overhanging]],
                    self.threshold,
                )
            ]
        ):
            aligned = np.frombuffer(shingles, np.uint32).take(
                positions[similar, None] + np.arange(self.width), mode="clip"
            )
            yield from zip(
                *merge_intervals(
                    *similar + self._shared_words(passages[similar], aligned)
                )
            )

    def _aligned(
        self,
        passages: np.ndarray,
        source_passages: np.ndarray,
        is_exact: np.ndarray,
        is_matched: np.ndarray,
    ) -> Iterable:
        """Return the spans of passages similar to their aligned source passages, updating both masks in place."""
        shingles, source_shingles = (
            np.concatenate([side[:-1, 0], side[-1]])
            for side in (passages, source_passages)
        )
        is_equal = shingles == source_shingles
        if len(equal_positions := is_equal.nonzero()[0]) == len(is_equal):
            is_exact[:] = True
            return [(0, len(passages) + self.words - 1)]
        equal_cumsum = counts_to_offsets(is_equal)
        equal_counts = equal_cumsum[self.width :] - equal_cumsum[: -self.width]
        numerator, denominator = self.threshold.as_integer_ratio()
        is_similar = (
            equal_counts * (numerator + denominator) >= 2 * self.width * numerator
        )

        # Counting aligned matches gives the exact intersection size, unless a shingle also occurs at another position.
        sorted_shingles = np.sort(
            np.concatenate([shingles, source_shingles[~is_equal]])
        )
        if len(
            repeated := sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        ):
            is_repeated = [
                repeated.take(repeated.searchsorted(side), mode="clip") == side
                for side in (shingles, source_shingles)
            ]
            repeated_cumsum = counts_to_offsets(is_repeated[0] | is_repeated[1])
            needs_recheck = (
                repeated_cumsum[self.width :] - repeated_cumsum[: -self.width] > 1
            )
            is_similar[needs_recheck] = meets_jaccard_threshold(
                passages[needs_recheck], source_passages[needs_recheck], self.threshold
            )
        if not len(similar := is_similar.nonzero()[0]):
            return []
        is_matched |= is_similar
        is_exact |= equal_counts == self.width
        if not equal_counts[similar].all():
            return zip(
                *merge_intervals(
                    *similar
                    + self._shared_words(passages[similar], source_passages[similar])
                )
            )
        return zip(
            *merge_intervals(
                equal_positions[equal_cumsum[similar]],
                equal_positions[equal_cumsum[similar + self.width] - 1]
                + self.shingle_words,
            )
        )

    def _findings(self, page: dict) -> Iterator[tuple]:
        passages = self._passages(page["shingles"])
        page_start = page["page"] * PASSAGES_PER_PAGE
        has_enough_votes, has_all_votes, is_exact, is_matched = np.zeros(
            (4, len(passages)), bool
        )
        keep_mask = np.ones(len(passages) + self.words - 1, bool)
        overhangs = []

        def mark_removed(spans: Iterable, offset: int, source: dict) -> Iterator[tuple]:
            for start, end in spans:
                keep_mask[offset + start : offset + end] = False
                yield page_start + offset + int(start), page_start + offset + int(
                    end
                ), source["source_doc"], None

        for source in page["sources"]:
            for range_start, source_start, count in zip(
                *(source["ranges"][field::3] for field in range(3))
            ):
                if source["shingles"] is None:
                    has_all_votes[
                        range_start : range_start + count
                    ] |= has_enough_votes[range_start : range_start + count]
                    has_enough_votes[range_start : range_start + count] = True
                    continue
                source_passages = self._passages(source["shingles"])
                shift = source_start - range_start
                overlap = slice(
                    max(range_start, -shift),
                    min(range_start + count, len(source_passages) - shift),
                )
                if overlap.start < overlap.stop:
                    aligned_passages = source_passages[
                        overlap.start + shift : overlap.stop + shift
                    ]
                    spans = self._aligned(
                        passages[overlap],
                        aligned_passages,
                        is_exact[overlap],
                        is_matched[overlap],
                    )
                    yield from mark_removed(spans, overlap.start, source)
                if overlap.stop - overlap.start < count and not source["is_same_text"]:
                    overhangs.append(
                        (
                            source,
                            range_start,
                            source_start,
                            count,
                            slice(overlap.start, overlap.stop + self.words - 1),
                        )
                    )
        for source, range_start, source_start, count, overlap_words in overhangs:
            if keep_mask[overlap_words].any():
                spans = self._overhanging(
                    passages[range_start : range_start + count],
                    source["shingles"],
                    source_start,
                )
                yield from mark_removed(spans, range_start, source)
        if (is_unmatched := has_enough_votes & ~is_matched).any() and keep_mask.any():
            keep_cumsum = counts_to_offsets(keep_mask)
            unmatched_starts = page_start + np.flatnonzero(
                is_unmatched & (keep_cumsum[self.words :] > keep_cumsum[: -self.words])
            )
            for start, end in zip(
                *merge_intervals(unmatched_starts, unmatched_starts + 1)
            ):
                yield int(start), int(end), None, None
        if len(exact_candidates := np.flatnonzero(has_all_votes & ~is_exact)):
            content_hashes = (
                passages[exact_candidates] @ odd_multipliers(self.width)
            ).view(np.int64)
            for start, content_hash in zip(
                (page_start + exact_candidates).tolist(), content_hashes.tolist()
            ):
                yield start, start + self.words, None, content_hash

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``MATCH_COLUMNS`` rows per page. Spans exclude leading and trailing words that differ from the source."""
        for batch in batches:
            for start in range(0, len(batch), PASSAGES_PER_PAGE):
                pages = batch[start : start + PASSAGES_PER_PAGE].to_pylist()
                if rows := [
                    (page["doc"], page["version"], *match)
                    for page in pages
                    for match in self._findings(page)
                ]:
                    yield pa.record_batch(
                        [pa.array(column, pa.int64()) for column in zip(*rows)],
                        MATCH_COLUMNS,
                    )

    def cut_surroundings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each text's ``windows`` with their context shingles, clipping passage offsets to the text's bounds."""
        for batch in text_batches(batches):
            shingles, offsets = hash_shingles(batch["text"], self.shingle_words)
            shingles = shingles.astype(np.uint32)
            all_rows = rows_of(batch["windows"])
            table = np.stack(
                [field.to_numpy() for field in batch["windows"].flatten().flatten()]
            )
            for chunk_start in range(0, len(all_rows), TILE_WINDOWS):
                rows = all_rows[chunk_start : chunk_start + TILE_WINDOWS]
                windows = dict(
                    zip(
                        WINDOW_COLUMNS,
                        table[:, chunk_start : chunk_start + TILE_WINDOWS],
                    )
                )
                context_starts = windows["at"] - self.width + 1
                lengths = offsets[rows + 1] - offsets[rows]
                windows["start"] = np.maximum(windows["start"], -context_starts)
                windows["end"] = np.minimum(windows["end"], lengths - windows["at"])
                positions = np.clip(
                    context_starts[:, None] + np.arange(2 * self.width - 1),
                    0,
                    lengths[:, None] - 1,
                )
                contexts = shingles[offsets[rows, None] + positions]
                packed_shingles = to_binary_array(
                    contexts.ravel(), np.arange(len(rows) + 1) * contexts.shape[1]
                )
                doc_keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
                yield pa.record_batch(
                    doc_keys | windows | {"shingles": packed_shingles}
                )

    def search_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``MATCH_COLUMNS`` rows for probe passages that are similar to an earlier passage in the same cell."""
        offsets = np.arange(self.width)
        stride = self.width + self.words
        for batch in _rebatch_by_cell(batches):
            doc, version, at, seeks, start, end, cell = (
                batch[name].to_numpy()
                for name in [*DOCUMENT_KEY, "at", "seeks", "start", "end", "cell"]
            )
            contexts = (
                to_ragged_bytes(batch["shingles"])
                .values.view(np.uint32)
                .reshape(len(batch), -1)
            )
            in_range = (start[:, None] <= offsets) & (offsets < end[:, None])
            is_probe = seeks[:, None] > 0
            cell_ids = np.unique(cell, return_inverse=True)[1]
            spans = [np.empty((2, 0), np.int64)]
            matches = find_earlier_matches(
                contexts,
                cell_ids,
                in_range & is_probe,
                in_range & ~is_probe,
                self.threshold,
            )
            for offset, probe_rows, build_rows in matches:
                passages = contexts[:, offset : offset + self.width]
                # Map all window pairs onto one axis, padded so that spans from different pairs never merge.
                pair_offsets = (probe_rows * len(batch) + build_rows) * stride + offset
                spans.append(
                    pair_offsets
                    + self._shared_words(passages[probe_rows], passages[build_rows])
                )
            starts, ends = merge_intervals(*np.hstack(spans))
            probe_rows, build_rows = np.divmod(starts // stride, len(batch))
            word_bounds = (
                at[probe_rows] - self.width + 1 + bounds % stride
                for bounds in (starts, ends)
            )
            null_content = pa.nulls(len(probe_rows), pa.int64())
            yield pa.record_batch(
                [
                    doc[probe_rows],
                    version[probe_rows],
                    *word_bounds,
                    doc[build_rows],
                    null_content,
                ],
                MATCH_COLUMNS,
            )

    def all_spans(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the batch's ``spans`` with exact repeats within each text and return each span's row, start and end."""
        shingles, offsets = hash_shingles(batch["text"], self.shingle_words)
        _, repeats = split_unique_and_repeated_ranges(shingles, offsets, self.width)
        rows = np.searchsorted(offsets, repeats[0], "right") - 1
        repeats[1] += self.shingle_words - 1
        input_spans = np.stack(
            [field.to_numpy() for field in batch["spans"].flatten().flatten()]
        )
        packed_spans = np.hstack(
            [
                repeats - offsets[rows] + (rows << 32),
                input_spans + (rows_of(batch["spans"]) << 32),
            ]
        )
        starts, ends = merge_intervals(*packed_spans)
        return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``cell`` so that no cell is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_cell_start = find_runs(batch["cell"].to_numpy())[0][-1]
        pending = [batch[last_cell_start:]]
        if last_cell_start:
            yield batch[:last_cell_start]
    yield from pending


def _remove_spans(
    batches: Iterator[pa.RecordBatch], matcher: _PassageMatcher
) -> Iterator[pa.RecordBatch]:
    """Remove each duplicate span and its trailing whitespace, yielding ``CLEANED_SCHEMA`` rows."""
    for batch in text_batches(batches):
        texts = to_ragged_bytes(batch["text"])
        row_bounds = np.arange(len(batch) + 1)
        words, (rows, starts, ends) = find_words(texts), matcher.all_spans(batch)
        byte_starts = words.starts[words.offsets[rows] + starts]
        next_word_starts = np.append(words.starts, len(texts.values))[
            words.offsets[rows] + ends
        ]
        lengths = np.minimum(next_word_starts, texts.offsets[rows + 1]) - byte_starts
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        span_offsets = np.searchsorted(rows, row_bounds)
        boundaries = np.concatenate(
            [
                [0],
                np.stack([byte_starts, byte_starts + lengths], 1).ravel(),
                [len(texts.values)],
            ]
        )
        cleaned_bytes = texts.values[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(counts_to_offsets(ends - starts)[span_offsets]),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "source_ids": batch["source_ids"],
                "text": to_binary_array(
                    cleaned_bytes,
                    texts.offsets - counts_to_offsets(lengths)[span_offsets],
                ).cast(pa.string()),
            }
        )


def _split_by_page(pairs: DataFrame, page: str, shift: Column) -> DataFrame:
    """Split passage ranges so that each, offset by ``shift``, falls on one page, stored in the column named by ``page``.

    Positions before the start of the text are assigned to its first page.
    """
    start = F.col("start")
    end = F.col("end")
    page_start = F.col(page) * PASSAGES_PER_PAGE - shift
    pages = F.sequence(
        *(
            F.floor(F.greatest(position + shift, F.lit(0)) / PASSAGES_PER_PAGE)
            for position in (start, end - 1)
        )
    )
    clipped_bounds = {
        "start": F.greatest(start, F.when(F.col(page) > 0, page_start)),
        "end": F.least(end, page_start + PASSAGES_PER_PAGE),
    }
    return pairs.withColumn(page, F.explode(pages)).withColumns(clipped_bounds)


def _find_duplicate_windows(
    corpus: DataFrame, matcher: _PassageMatcher, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Pair every later window with the earliest window of its signature. Return the pairs and a shard count for them."""
    shards = estimate_shard_count(
        corpus, 2 * matcher.hashes / (matcher.width + 1) / BYTES_PER_WORD
    )
    windows = repeated_keys(
        corpus, matcher.signatures, ["hash", "start_back", "end_back"], shards
    )
    first_position = F.struct(
        *(F.col(f"first_{name}").alias(name) for name in [*DOCUMENT_KEY, "at"])
    )
    is_later = F.col("first") < F.struct(*DOCUMENT_KEY, "at")
    windows = windows.withColumns(
        {"first": first_position, "key": F.when(F.col("crowded"), F.col("key"))}
    )
    windows = windows.drop("first_doc", "first_version", "first_at").filter(
        F.col("crowded") | is_later
    )
    windows, window_count = workspace.keep_counting(windows, "windows")

    hot_key_windows = windows.filter("crowded")
    earliest = workspace.keep(
        hot_key_windows.groupBy("key").agg(F.min("first").alias("earliest")), "earliest"
    )
    hot_key_windows = skew_safe_join(hot_key_windows, earliest, ["key"])
    hot_key_windows = (
        hot_key_windows.withColumn("first", F.col("earliest"))
        .drop("earliest")
        .filter(is_later)
    )
    pairs = (
        windows.filter("NOT crowded")
        .unionByName(hot_key_windows)
        .selectExpr(
            *DOCUMENT_KEY,
            "at",
            "hash",
            "xxhash64(hash, first) AS signature",
            "first.doc AS source_doc",
            "first.version AS source_version",
            "first.at - at AS shift",
            "at - start_back AS start",
            "at - end_back + 1 AS end",
        )
    )
    return pairs, shard_count_for_records(corpus, RECORDS_PER_MARK * window_count)


def _find_candidate_pairs(
    windows: DataFrame, shards: int, matcher: _PassageMatcher, workspace: Workspace
) -> DataFrame:
    """Run the interval join and return the candidate pairs as ``PAIR_COLUMNS`` rows."""
    paged_windows = (
        _split_by_page(windows, "page", F.lit(0))
        .select(*PAIR_COLUMNS, "hash")
        .repartition(shards, *PAGE_KEY)
    )
    return workspace.keep(
        paged_windows.mapInArrow(
            matcher.join_intervals, _long_columns_ddl(PAIR_COLUMNS)
        ),
        "candidates",
    )


def _verify_candidates(
    corpus: DataFrame,
    candidates: DataFrame,
    matcher: _PassageMatcher,
    workspace: Workspace,
) -> DataFrame:
    """Compare the candidates with their sources and return ``MATCH_COLUMNS`` rows."""
    is_same_text = F.expr("doc = source_doc AND version = source_version")
    is_self_pair = is_same_text & (F.col("shift") == 0)
    pairs = _split_by_page(candidates, "source_page", F.col("shift"))
    page_keys = pairs.select(PAGE_KEY).union(pairs.select(SOURCE_PAGE_KEY))
    pages_by_doc = page_keys.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("page").alias("pages")
    )
    texts = (
        corpus.drop("doc_id")
        .join(pages_by_doc, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )
    pages = workspace.keep(
        texts.mapInArrow(
            matcher.cut_pages, f"{_long_columns_ddl(PAGE_KEY)}, shingles binary"
        ),
        "pages",
    )

    range_expr = f"array(start % {PASSAGES_PER_PAGE}, (start + shift) % {PASSAGES_PER_PAGE}, end - start)"
    self_pairs, source_pairs = (
        pairs.filter(condition)
        .groupBy(*PAGE_KEY, *SOURCE_PAGE_KEY)
        .agg(F.flatten(F.collect_list(F.expr(range_expr))).alias("ranges"))
        for condition in (is_self_pair, ~is_self_pair)
    )
    pairs_with_shingles = source_pairs.join(
        pages.toDF(*SOURCE_PAGE_KEY, "shingles"), SOURCE_PAGE_KEY
    )
    sources = pairs_with_shingles.unionByName(self_pairs, allowMissingColumns=True)
    source_struct = F.struct(
        "source_doc", is_same_text.alias("is_same_text"), "ranges", "shingles"
    )
    sources_by_page = sources.groupBy(PAGE_KEY).agg(
        F.collect_list(source_struct).alias("sources")
    )
    matches = workspace.keep(
        sources_by_page.join(pages, PAGE_KEY).mapInArrow(
            matcher.verify, _long_columns_ddl(MATCH_COLUMNS)
        ),
        "findings",
    )
    workspace.release(candidates, pages)
    return matches


def _probe_and_build_windows(
    windows: DataFrame, unmatched: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Return ``WINDOW_COLUMNS`` rows: probe windows over ``unmatched`` passages and earlier build windows of their signatures."""
    position = F.struct(*DOCUMENT_KEY, "at")
    context_start = F.col("at") - width + 1
    unmatched_ranges = unmatched.selectExpr(
        *DOCUMENT_KEY,
        f"start div {PASSAGES_PER_PAGE} AS page",
        "start AS low",
        "end AS high",
    )
    # Force a shuffle join: compressed tables of small integers look far smaller than they would be when broadcast.
    overlapping = (
        _split_by_page(windows, "page", F.lit(0))
        .join(unmatched_ranges.hint("shuffle_hash"), PAGE_KEY)
        .filter("start < high AND low < end")
    )
    probe_windows = overlapping.groupBy(*DOCUMENT_KEY, "at", "signature").agg(
        F.min(F.greatest("start", "low") - context_start).alias("start"),
        F.max(F.least("end", "high") - context_start).alias("end"),
    )
    probe_windows = workspace.keep(
        probe_windows.withColumn("seeks", F.lit(1)), "seekers"
    )
    last_probes = (
        probe_windows.groupBy("signature")
        .agg(F.max(position).alias("last"))
        .hint("shuffle_hash")
    )
    build_windows = skew_safe_join(windows, last_probes, ["signature"]).filter(
        position < F.col("last")
    )
    build_windows = build_windows.selectExpr(
        *DOCUMENT_KEY,
        "at",
        "signature",
        "0 AS seeks",
        "0L AS start",
        f"{width}L AS end",
    )
    build_windows = workspace.keep(build_windows, "holders")
    return skew_safe_join(
        probe_windows, build_windows.select("signature").distinct(), ["signature"]
    ).unionByName(build_windows)


def _search_windows(
    corpus: DataFrame,
    windows: DataFrame,
    shards: int,
    matcher: _PassageMatcher,
    workspace: Workspace,
) -> DataFrame:
    """Match probe windows against build windows and return ``MATCH_COLUMNS`` rows.

    ``windows`` has ``WINDOW_COLUMNS``. Each cell pairs one probe tile with one build tile of the same signature.
    """
    windows_by_doc = windows.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*WINDOW_COLUMNS)).alias("windows")
    )
    texts = (
        corpus.drop("doc_id")
        .join(windows_by_doc.hint("merge"), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )
    contexts = texts.mapInArrow(
        matcher.cut_surroundings,
        f"{_long_columns_ddl([*DOCUMENT_KEY, *WINDOW_COLUMNS])}, shingles binary",
    )
    contexts = workspace.keep(contexts, "surroundings")
    dedup_columns = [*WINDOW_COLUMNS[1:], "shingles"]
    distinct_build = (
        contexts.filter("seeks = 0")
        .groupBy(dedup_columns)
        .agg(F.min(F.struct(*DOCUMENT_KEY, "at")).alias("first"))
    )
    all_windows = contexts.filter("seeks = 1").unionByName(
        workspace.keep(distinct_build.select(*dedup_columns, "first.*"), "distinct")
    )

    tile_counts = all_windows.groupBy("signature").agg(
        F.ceil(F.sum("seeks") / TILE_WINDOWS).alias("across"),
        F.ceil(F.sum(1 - F.col("seeks")) / TILE_WINDOWS).alias("down"),
    )
    tile_counts = workspace.keep(tile_counts.filter("across > 1 OR down > 1"), "tiles")
    tiled = skew_safe_join(all_windows, tile_counts, ["signature"], "left").fillna(
        1, ["across", "down"]
    )
    salt_expr = "xxhash64(doc, version, at)"
    cell_index_expr = f"IF(seeks = 1, pmod({salt_expr}, across) * down + other, other * down + pmod({salt_expr}, down))"
    cells = tiled.selectExpr(
        "*", "explode(sequence(0L, IF(seeks = 1, down, across) - 1)) AS other"
    ).selectExpr(
        *all_windows.columns, f"xxhash64(signature, {cell_index_expr}) AS cell"
    )
    # Sort a window's probe row before its build row so that it does not match itself.
    sorted_cells = cells.repartition(shards, "cell").sortWithinPartitions(
        "cell", *DOCUMENT_KEY, "at", F.desc("seeks")
    )
    return sorted_cells.mapInArrow(
        matcher.search_cells, _long_columns_ddl(MATCH_COLUMNS)
    )


def remove_repeated_passages(
    docs: DataFrame,
    passage_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.75,
    hashes: int = 8,
    votes: int = 4,
) -> DataFrame:
    """Remove exact and near-duplicate passages, returning one ``CLEANED_SCHEMA`` row per input row.

    Each row has the cleaned ``text``, the removed ``spans`` as word offsets, and their ``source_ids``.

    A passage is removed if its shingles have a Jaccard similarity of at least ``threshold`` with an earlier
    passage, either in a document with a smaller id or earlier in the same text. Words are split on ASCII
    whitespace and A-Z are lowercased for comparison. Every exact duplicate is found. With the defaults, a passage
    exactly at the threshold shares at least ``votes`` of ``hashes`` signatures with its source 97% of the time,
    and recall is higher for longer duplicates.

    Texts shorter than a passage are unchanged, and null texts become empty. Duplicate rows are treated as one
    document and get the same result; rows with a null id are ordered last; different texts with the same id are
    ordered deterministically. Empty input gives empty output. Other columns are ignored, whatever their names.
    Each text is loaded in full by a single task, which needs about 30 times the text's size in memory.
    """
    if not (0 < shingle_words < passage_words and 0 < votes <= hashes):
        raise ValueError(
            "a passage must be longer than a shingle, and needs from 1 to all of the hashes' votes"
        )
    matcher = _PassageMatcher(
        shingle_words,
        passage_words - shingle_words + 1,
        threshold_to_fraction(threshold),
        hashes,
        votes,
    )
    workspace = Workspace(docs.sparkSession)
    corpus = prepare_corpus(docs)
    windows, shards = _find_duplicate_windows(corpus, matcher, workspace)
    matches = _verify_candidates(
        corpus,
        _find_candidate_pairs(windows, shards, matcher, workspace),
        matcher,
        workspace,
    )
    unmatched = matches.filter("source_doc IS NULL AND content IS NULL")
    fallback_windows = _probe_and_build_windows(
        windows, unmatched, matcher.width, workspace
    )
    verified = matches.filter("source_doc IS NOT NULL").union(
        _search_windows(corpus, fallback_windows, shards, matcher, workspace)
    )

    position = F.struct(*DOCUMENT_KEY, "start")
    exact_candidates = with_group_totals(
        matches.filter("content IS NOT NULL"),
        ["content"],
        F.min(position).alias("first"),
    )
    exact_duplicates = (
        exact_candidates.filter(F.col("first") < position)
        .withColumn("source_doc", F.col("first.doc"))
        .select(MATCH_COLUMNS)
    )
    spans = (
        verified.union(exact_duplicates)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_list(F.struct("start", "end")).alias("spans"),
            F.sort_array(F.collect_set("source_doc")).alias("source_ids"),
        )
    )
    spans = workspace.keep(spans, "spans")
    workspace.release_all_but(spans)
    docs_with_spans = corpus.join(spans, DOCUMENT_KEY, "left")
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "source_ids")
    )
    return docs_with_spans.select("doc_id", "text", *array_columns).mapInArrow(
        partial(_remove_spans, matcher=matcher), CLEANED_SCHEMA
    )
