"""Exact Jaccard self-join of the sets in one tile, using relations between sets to skip redundant work.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). Posting lists are split
into blocks by set size and sorted by token position, so a probe skips the rest of a block at the first entry
that fails the positional filter. A set similar to one already processed reuses that set's overlap counts and
updates them incrementally from the few tokens in which the two differ.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tideline.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
)


def min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum number of tokens that two sets of these sizes must share to meet the Jaccard threshold."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class _SetIndex:
    """Inverted index over sets given in descending size order, with token ids assigned and sorted by ascending frequency."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.threshold = threshold
        self.sizes = np.array([len(token_set) for token_set in sets])
        self.offsets = counts_to_offsets(self.sizes)
        set_ids = counts_to_segment_ids(self.sizes)

        hashes = np.concatenate(sets)
        hash_order = np.argsort(hashes)
        starts, counts = find_runs(hashes[hash_order])
        frequency_order = np.argsort(counts, kind="stable")
        self.list_sizes = counts[frequency_order]
        self.list_starts = starts[frequency_order]
        self.holders = set_ids[hash_order]
        token_ids = np.empty(len(counts), np.int64)
        token_ids[frequency_order] = np.arange(len(counts))
        self.tokens = np.sort(
            self.holders * len(counts) + np.repeat(token_ids, counts)
        ) - set_ids * len(counts)

        prefix_lengths = (
            self.sizes - min_required_overlap(self.sizes, self.sizes, threshold) + 1
        )
        set_ids = counts_to_segment_ids(prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        tokens = self.tokens[self.offsets[set_ids] + positions]
        order = np.lexsort((positions, self.sizes[set_ids], tokens))
        self.entry_sets = set_ids[order]
        tokens = tokens[order]
        self.block_starts, block_lengths = find_runs(
            tokens, self.sizes[self.entry_sets]
        )
        self.block_sizes = self.sizes[self.entry_sets[self.block_starts]]
        self.first_blocks = counts_to_offsets(
            np.bincount(tokens[self.block_starts], minlength=len(counts))
        )
        self.entry_keys = (
            counts_to_segment_ids(block_lengths) * self.sizes[0] + positions[order]
        )

    def tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the ids greater than ``set_id`` whose sets pass the prefix and positional filters against it."""
        size = self.sizes[set_id]
        prefix = self.tokens_of(set_id)[
            : size
            + (-size * self.threshold.numerator // self.threshold.denominator)
            + 1
        ]
        block_counts = self.first_blocks[prefix + 1] - self.first_blocks[prefix]
        blocks = concat_ranges(self.first_blocks[prefix], block_counts)
        min_overlap = min_required_overlap(
            size, self.block_sizes[blocks], self.threshold
        )
        max_position = self.block_sizes[blocks] - min_overlap
        can_match = (min_overlap <= size - counts_to_segment_ids(block_counts)) & (
            max_position >= 0
        )
        starts = self.block_starts[blocks[can_match]]
        ends = np.searchsorted(
            self.entry_keys, (blocks * self.sizes[0] + max_position)[can_match], "right"
        )
        candidate_ids = np.flatnonzero(
            np.bincount(self.entry_sets[concat_ranges(starts, ends - starts)])
        )
        return candidate_ids[candidate_ids > set_id]

    def count_overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        token_mask = np.zeros(len(self.list_sizes), bool)
        token_mask[self.tokens_of(set_id)] = True
        is_shared = token_mask[
            self.tokens[concat_ranges(self.offsets[other_ids], self.sizes[other_ids])]
        ]
        return np.add.reduceat(
            is_shared, counts_to_offsets(self.sizes[other_ids])[:-1], dtype=np.int64
        )

    def count_surplus(self, set_id: int, other_id: int) -> np.ndarray:
        """For every set, count its tokens that are in set ``set_id`` but not in set ``other_id``."""
        difference = np.setdiff1d(
            self.tokens_of(set_id), self.tokens_of(other_id), assume_unique=True
        )
        postings = self.holders[
            concat_ranges(self.list_starts[difference], self.list_sizes[difference])
        ]
        return np.bincount(postings, minlength=len(self.sizes))


def find_similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set index, matching set indices, overlaps)``, reporting each similar pair once. Sets must be non-empty."""
    order = np.argsort([-len(token_set) for token_set in sets], kind="stable")
    index = _SetIndex([sets[i] for i in order], threshold)
    overlaps = np.full((len(sets), len(sets)), -1, np.int32)
    nearest_ids = np.arange(len(sets))
    best_similarity = np.zeros(len(sets))
    for set_id in range(len(sets) - 1):
        candidate_ids = index.candidates(set_id)
        nearest_id = nearest_ids[set_id]
        is_cached = overlaps[nearest_id, candidate_ids] >= 0
        if is_cached.any():
            delta = index.count_surplus(set_id, nearest_id) - index.count_surplus(
                nearest_id, set_id
            )
            overlaps[set_id, candidate_ids[is_cached]] = (overlaps[nearest_id] + delta)[
                candidate_ids[is_cached]
            ]
        if not is_cached.all():
            overlaps[set_id, candidate_ids[~is_cached]] = index.count_overlaps(
                set_id, candidate_ids[~is_cached]
            )

        min_overlap = min_required_overlap(
            index.sizes[set_id], index.sizes[candidate_ids], threshold
        )
        match_ids = candidate_ids[overlaps[set_id, candidate_ids] >= min_overlap]
        if len(match_ids):
            match_overlaps = overlaps[set_id, match_ids]
            similarity = match_overlaps / (
                index.sizes[set_id] + index.sizes[match_ids] - match_overlaps
            )
            is_closer = similarity > best_similarity[match_ids]
            nearest_ids[match_ids[is_closer]], best_similarity[match_ids[is_closer]] = (
                set_id,
                similarity[is_closer],
            )
            yield order[set_id], order[match_ids], match_overlaps
