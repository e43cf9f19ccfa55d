"""Vector idioms for the NumPy code that runs inside tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers (the SplitMix64 finaliser)."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed pseudo-random odd numbers; multiplying by one permutes the 64-bit numbers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several stretches begins when they are laid end to end, then their total."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of stretches laid end to end, the number of its stretch."""
    return np.repeat(np.arange(len(counts)), counts)


def rows_of(lists: pa.ListArray) -> np.ndarray:
    """For each element of a column of lists, its row."""
    return counts_to_segment_ids(lists.value_lengths().to_numpy())


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and count, end to end."""
    offsets = counts_to_offsets(counts)
    places = np.repeat(starts - offsets[:-1], counts)
    places += np.arange(offsets[-1])
    return places


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal intervals that the given half-open ones cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into stretches that weigh about ``limit``; a heavier row ends its stretch."""
    for start, count in zip(*find_runs(counts_to_offsets(weights)[:-1] // limit)):
        yield slice(start, start + count)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each stretch of ``values`` between two offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy and other native code allocate on the C library's heap, which no pool of Arrow's trims.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make a task give freed memory back; a worker would keep it for as long as it lives, also while it is idle.

    Arrow's goes back after each batch. The rest, which the next batch can use again, goes before and after the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        for result in task(batches):
            yield result
            pa.default_memory_pool().release_unused()
        _release_freed_memory()

    return run
