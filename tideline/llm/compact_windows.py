"""MinHash signatures for all passages of a text at once, and interval operations on them.

Based on Feng and Deng, "Allign" (2021). In the Cartesian tree of a text's token hashes, a node is the minimum of
every passage that contains it and lies within its subtree. This *compact window* represents all those passages,
and a text of n tokens has only about 2 n / w windows wide enough for a passage of w tokens.
"""

import numpy as np

from tideline.llm.arrays import (
    odd_multipliers,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
)

# Number of passages processed at a time, chosen so that their hashes fit in the CPU cache.
STRIDE = 1 << 15


def _sliding_extrema(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _window_minima_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions that hold the minimum of at least one sliding window of ``width`` hashes."""
    is_minimum = np.zeros(len(hashes), bool)
    padding = np.zeros(width - 1, hashes.dtype)
    for start in range(0, len(hashes) - width + 1, STRIDE):
        chunk = slice(start, start + STRIDE + width - 1)
        minima = np.concatenate(
            [padding, _sliding_extrema(np.minimum, hashes[chunk], width), padding]
        )
        is_minimum[chunk] |= (
            _sliding_extrema(np.maximum, minima, width) == hashes[chunk]
        )
    return np.flatnonzero(is_minimum)


def _nearest_ancestors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based positions of each node's nearest left and right ancestors; out of range means none."""
    sparse_table = [np.concatenate([[-1], values, [-1]])]
    for level in range(len(values).bit_length() - 1):
        step = 1 << level
        next_level = sparse_table[-1].copy()
        np.minimum(
            sparse_table[-1][:-step], sparse_table[-1][step:], out=next_level[:-step]
        )
        sparse_table.append(next_level)
    values, before, after = (
        sparse_table[0][1:-1],
        np.arange(1, len(values) + 1),
        np.arange(2, len(values) + 2),
    )
    for level in reversed(range(len(sparse_table))):
        step = 1 << level
        before -= step * (sparse_table[level].take(before - step, mode="clip") > values)
        after += step * (sparse_table[level].take(after) >= values)
    return before - 1, after


def build_compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Return rows ``left``, ``centre`` and ``right`` (exclusive) for the nodes at least ``width`` wide in the
    Cartesian trees over the given ranges of 32-bit hashes.

    A node's subtree lies between its nearest left and right ancestors; on ties, the leftmost minimum is the ancestor.
    Ancestors of a wide node are also wide, so the tree is built from passage minima only, in a number of steps
    independent of its depth. The tree for a range is the full tree clipped to that range.
    """
    nodes = _window_minima_positions(hashes, width)
    before, after = map(
        np.concatenate([[-1], nodes, [len(hashes)]]).take,
        _nearest_ancestors(hashes[nodes]),
    )
    first_nodes = np.searchsorted(nodes, lefts)
    counts = np.searchsorted(nodes, rights) - first_nodes
    node_ids = concat_ranges(first_nodes, counts)
    range_ids = counts_to_segment_ids(counts)
    lefts = np.maximum(before[node_ids] + 1, lefts[range_ids])
    rights = np.minimum(after[node_ids], rights[range_ids])
    return np.stack([lefts, nodes[node_ids], rights]).compress(
        rights - lefts >= width, axis=1
    )


def split_unique_and_repeated_ranges(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split passages into ranges of first occurrences and ranges of exact repeats within the same text.

    Each result has two rows: the start of each range's first passage and the end of its last.
    """
    hashes = tokens
    covered = 1
    text_ids = counts_to_segment_ids(np.diff(offsets))
    for multiplier in odd_multipliers((width - 1).bit_length()):
        step = min(covered, width - covered)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        covered = covered + step
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    position_mask = np.uint64((1 << len(tokens).bit_length()) - 1)
    keys = np.sort(hashes[starts] & ~position_mask | starts.view(np.uint64))
    candidates = np.flatnonzero(keys[1:] ^ keys[:-1] <= position_mask)
    earlier = keys[candidates] & position_mask
    later = keys[candidates + 1] & position_mask
    is_passage, is_repeat = np.zeros((2, len(tokens)), bool)
    is_passage[starts] = True
    is_repeat[
        later[
            (hashes[earlier] == hashes[later]) & (text_ids[earlier] == text_ids[later])
        ]
    ] = True

    def mask_to_ranges(mask: np.ndarray) -> np.ndarray:
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return np.stack([edges[::2], edges[1::2] + width - 1])

    return mask_to_ranges(is_passage & ~is_repeat), mask_to_ranges(is_repeat)


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals covered by at least ``min_coverage`` of the given half-open intervals."""
    events = np.sort(np.append(2 * starts, 2 * ends + 1))
    run_starts, counts = find_runs(events >> 1)
    is_covered = (
        np.cumsum(1 - 2 * (events & 1))[run_starts + counts - 1] >= min_coverage
    )
    edges = (events[run_starts] >> 1)[np.diff(is_covered, prepend=False)]
    return edges[::2], edges[1::2]


def intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise intersection and union sizes of two matrices, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        sorted_rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)

    union_sizes = count_distinct(np.hstack([left, right]))
    return count_distinct(left) + count_distinct(right) - union_sizes, union_sizes
