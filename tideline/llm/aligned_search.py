"""Exact similarity search for passages among all windows that share a signature.

Each window has a *context*: the ``2 * width - 1`` shingles around its centre. The passage at a given offset
in the context is compared with the passages at the same offset in earlier windows of the same *bucket*.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tideline.llm.arrays import (
    odd_multipliers,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_weight,
)
from tideline.llm.compact_windows import intersection_and_union_sizes

# Number of passage pairs held in memory at a time.
PAIR_BATCH_SIZE = 20_000


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each pair of corresponding rows has a Jaccard similarity of at least ``threshold``."""
    intersection_sizes, union_sizes = intersection_and_union_sizes(left, right)
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _count_new_shingles(
    contexts: np.ndarray, bucket_ids: np.ndarray, width: int
) -> np.ndarray:
    """Count, per window and offset, the passage's shingles that have not appeared earlier in the bucket."""
    keys = np.sort(contexts.ravel().astype(np.int64) << 32 | np.arange(contexts.size))
    positions = keys & 0xFFFFFFFF
    is_new = np.zeros(contexts.size, bool)
    is_new[
        positions[find_runs(keys >> 32, bucket_ids[positions // contexts.shape[1]])[0]]
    ] = True
    prefix_sums = np.pad(is_new.reshape(contexts.shape), ((0, 0), (1, 0))).cumsum(
        axis=1, dtype=np.int32
    )
    return prefix_sums[:, width:] - prefix_sums[:, :width]


def _to_sorted_sets(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each row; return the sorted rows, a mask of first occurrences and the distinct count per row."""
    sorted_rows = np.sort(passages, axis=1)
    is_distinct = np.ones(passages.shape, bool)
    is_distinct[:, 1:] = sorted_rows[:, 1:] != sorted_rows[:, :-1]
    return sorted_rows, is_distinct, is_distinct.sum(axis=1)


def _max_match_size(
    sizes: np.ndarray, num_missing: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest size of a set that matches one of ``sizes`` while lacking ``num_missing`` of its members, or 0."""
    max_sizes = (
        sizes - num_missing
    ) * threshold.denominator // threshold.numerator - num_missing
    return np.where(max_sizes >= sizes - num_missing, np.maximum(max_sizes, 0), 0)


def _search_similar_passages(
    passages: np.ndarray,
    bucket_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """For each row index in ``queries``, return a similar earlier row of ``candidates`` in the same bucket, or -1.

    Uses prefix filtering: a match must contain one of the query's rarest shingles, so only their posting lists are
    scanned, and only until a match is found.
    """
    width = passages.shape[1]
    content_hashes = passages[candidates] @ odd_multipliers(width) + bucket_ids[
        candidates
    ].astype(np.uint64)
    candidates = candidates[np.sort(np.unique(content_hashes, return_index=True)[1])]
    shingles, is_distinct, sizes = _to_sorted_sets(passages[candidates])
    keys = (
        (bucket_ids[candidates, None] << 32 | shingles) * (width + 1) + sizes[:, None]
    )[is_distinct]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    postings = np.repeat(candidates, sizes)[order]

    shingles, is_distinct, sizes = _to_sorted_sets(passages[queries])
    query_keys = (bucket_ids[queries, None] << 32 | shingles) * (width + 1)
    starts = np.searchsorted(keys, query_keys)
    counts = np.where(
        is_distinct,
        np.searchsorted(keys, query_keys + width, "right") - starts,
        len(keys) + 1,
    )
    rarest = np.argsort(counts, axis=1, kind="stable")[
        :, : int(width * (1 - threshold)) + 1
    ]
    max_sizes = np.minimum(
        _max_match_size(sizes[:, None], np.arange(rarest.shape[1]), threshold), width
    )
    starts = np.take_along_axis(starts, rarest, axis=1)
    ends = np.searchsorted(
        keys, np.take_along_axis(query_keys, rarest, axis=1) + max_sizes, "right"
    )

    matches, step = np.full(len(queries), -1), 1
    while len(pending := np.flatnonzero((matches < 0) & (starts < ends).any(axis=1))):
        counts = np.clip(ends[pending] - starts[pending], 0, step)
        for batch in slice_by_weight(counts.sum(axis=1), PAIR_BATCH_SIZE):
            query_idx = pending[batch][counts_to_segment_ids(counts[batch].sum(axis=1))]
            candidate_rows = postings[
                concat_ranges(starts[pending[batch]].ravel(), counts[batch].ravel())
            ]
            pairs = np.sort(
                (query_idx * len(passages) + candidate_rows)[
                    candidate_rows < queries[query_idx]
                ]
            )
            query_idx, candidate_rows = np.divmod(
                pairs[find_runs(pairs)[0]], len(passages)
            )
            similar = np.flatnonzero(
                meets_jaccard_threshold(
                    passages[queries[query_idx]], passages[candidate_rows], threshold
                )
            )
            earliest = similar[find_runs(query_idx[similar])[0]]
            matches[query_idx[earliest]] = candidate_rows[earliest]
        starts, step = starts + step, 4 * step
    return matches


def find_earlier_matches(
    contexts: np.ndarray,
    bucket_ids: np.ndarray,
    query_mask: np.ndarray,
    candidate_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(offset, query windows, matched windows)`` for query passages similar to an earlier candidate passage.

    Windows must be sorted by ``bucket_ids``, numbered from 0, and then by position. Both masks have one column per offset.
    """
    width = query_mask.shape[1]
    new_counts = _count_new_shingles(contexts, bucket_ids, width)
    query_mask = query_mask & (new_counts <= int(width * (1 - threshold)))
    for offset in np.flatnonzero(query_mask.any(axis=0)).tolist():
        passages = contexts[:, offset : offset + width]
        queries = np.flatnonzero(query_mask[:, offset])
        max_sizes = _max_match_size(
            _to_sorted_sets(passages[queries])[2],
            new_counts[queries, offset],
            threshold,
        )
        bucket_max = np.zeros(bucket_ids[-1] + 1, np.int64)
        bucket_min = np.full(bucket_ids[-1] + 1, np.iinfo(np.int64).max)
        np.maximum.at(bucket_max, bucket_ids[queries], max_sizes)
        candidates = np.flatnonzero(
            candidate_mask[:, offset] & (bucket_max[bucket_ids] > 0)
        )
        sizes = _to_sorted_sets(passages[candidates])[2]
        np.minimum.at(bucket_min, bucket_ids[candidates], sizes)
        if len(queries := queries[max_sizes >= bucket_min[bucket_ids[queries]]]):
            matches = _search_similar_passages(
                passages,
                bucket_ids,
                queries,
                candidates[sizes <= bucket_max[bucket_ids[candidates]]],
                threshold,
            )
            yield offset, queries[matches >= 0], matches[matches >= 0]
