"""Vectorized word splitting and word and shingle hashing over the raw bytes of a batch of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.arrays import (
    GOLDEN_RATIO,
    counts_to_offsets,
    concat_ranges,
    mix64,
    slice_by_weight,
)

# Bytes of text a task processes at a time. Intermediate arrays use about 30 times as much memory.
BATCH_BYTES = 2 << 20

# Bytes of text hashed at a time, sized so the intermediate arrays fit in the CPU cache.
CACHE_BLOCK_BYTES = 1 << 18


class RaggedArray(NamedTuple):
    """Concatenated per-document arrays: document ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class WordSpans(NamedTuple):
    """The byte range of every word in a batch, and each document's offset into those ranges."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``BATCH_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_words(texts: RaggedArray) -> WordSpans:
    """Return the spans of the words delimited by ASCII whitespace."""
    is_word_byte = (texts.values != ord(" ")) & (
        (texts.values < ord("\t")) | (texts.values > ord("\r"))
    )
    return find_runs(is_word_byte, texts.offsets)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the maximal runs of true values in ``mask``, split at the text boundaries in ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
    windows = sliding_uint64_view(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix64(
            mix64(windows[positions] << unused_bits) + remaining_bytes.view(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_ranges] - 1) // 8
    positions = np.repeat(starts[long_ranges], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    tail_hashes = hash_chunks(
        positions, np.repeat(ends[long_ranges], extra_chunks) - positions
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, counts_to_offsets(extra_chunks)[:-1]
    )
    return hashes


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each word in each text, in order."""
    data = to_ragged_bytes(texts)
    words = find_words(data)
    return RaggedArray(
        hash_ranges(data.values, words.starts, words.ends), words.offsets
    )


def hash_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Return a 64-bit hash of each shingle of ``width`` consecutive words, in order, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words, and a text with no words yields none.
    """
    blocks = list(
        slice_by_weight(pc.binary_length(texts).to_numpy(), CACHE_BLOCK_BYTES)
    ) or [slice(0)]
    hashes, counts = zip(
        *(_shingles_and_counts(texts[block], width) for block in blocks)
    )
    return RaggedArray(
        np.concatenate(hashes), counts_to_offsets(np.concatenate(counts))
    )


def _shingles_and_counts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = hash_words(pc.ascii_lower(texts))
    padded_lengths = np.where(
        word_hashes.counts > 0, np.maximum(word_hashes.counts, width), 0
    )
    starts = counts_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_hashes.counts)] = word_hashes.values
    hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        hashes *= GOLDEN_RATIO
        hashes += padded[step : step + len(hashes)]
    counts = np.maximum(padded_lengths - width + 1, 0)
    return mix64(hashes[concat_ranges(starts[:-1], counts)]), counts
