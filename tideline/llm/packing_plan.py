"""Plan which chunk lengths to pack together in a window, and how often, from a histogram of lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost depends
only on the window size, not on the number of chunks.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

# A combination whose gradient is below this would change the plan by a fraction of a sequence.
MIN_GRADIENT = 0.25


class PackingStrategy(NamedTuple):
    """A group of ``repeats`` sequences, each holding one chunk per entry of ``lengths``, in that order."""

    lengths: tuple[int, ...]
    repeats: int


def exact_fit_combinations(has_length: np.ndarray) -> np.ndarray:
    """Return every combination of up to three lengths that fills the window exactly, one per column.

    ``has_length`` flags which lengths up to the window occur. A 0 in a combination marks an unused entry.
    """
    window = len(has_length) - 1
    usable = np.append(True, has_length[1:])
    short, middle = np.meshgrid(
        np.flatnonzero(usable[: window // 3 + 1]),
        np.flatnonzero(usable[: window // 2 + 1]),
    )
    combinations = np.stack([window - middle - short, middle, short]).reshape(3, -1)
    long, middle, short = combinations
    return combinations[:, (short <= middle) & (middle <= long) & usable[long]]


class _ActiveSet:
    """The active combinations, with the inverse of their Gram matrix factored as ``root @ root.T``."""

    def __init__(self, combinations: np.ndarray, histogram: np.ndarray):
        self._combinations = combinations
        self._histogram = histogram
        self._root = np.zeros((len(histogram), len(histogram)))
        self.members = np.empty(0, np.int64)

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return vector[self._combinations[:, self.members]].sum(axis=0)

    def least_squares(self) -> np.ndarray:
        root = self._root[: len(self.members), : len(self.members)]
        return root @ (self._products(self._histogram) @ root)

    def add(self, combination: int) -> bool:
        """Add a combination unless it is linearly dependent on the members. Return whether it was added."""
        count = len(self.members)
        root = self._root[:count, :count]
        column = np.bincount(
            self._combinations[:, combination], minlength=len(self._histogram)
        ).astype(float)
        column[0] = 0
        products = self._products(column)
        projection = products[products > 0] @ root[products > 0]
        squared_residual = column @ column - projection @ projection
        if squared_residual < 1e-9:
            return False
        self._root[count, :count] = 0
        self._root[: count + 1, count] = np.append(-root @ projection, 1) / np.sqrt(
            squared_residual
        )
        self.members = np.append(self.members, combination)
        return True

    def remove(self, index: int) -> None:
        """Remove the member at ``index`` using a Householder reflection, moving the last member to that index."""
        root = self._root[: len(self.members), : len(self.members)]
        reflector = root[index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        root -= np.outer(root @ reflector, 2 * reflector / (reflector @ reflector))
        root[index], self.members[index] = root[-1], self.members[-1]
        self.members = self.members[:-1]


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the non-negative repeat counts of the combinations that best fit ``histogram`` (Lawson-Hanson)."""
    histogram = np.append(0.0, histogram[1:])
    active_set = _ActiveSet(combinations, histogram)
    repeats = np.zeros(combinations.shape[1])
    tolerance = max(MIN_GRADIENT, 1e-7 * histogram.max())
    for _ in range(3 * len(repeats)):
        members = active_set.members
        fitted = np.bincount(
            combinations[:, members].ravel(),
            np.tile(repeats[members], 3),
            len(histogram),
        )
        residual = histogram - fitted
        residual[0] = 0
        gradient = residual[combinations].sum(axis=0)
        if gradient.max() <= tolerance or not active_set.add(gradient.argmax()):
            break
        while (solution := active_set.least_squares()).min(initial=1) <= 0:
            current = repeats[active_set.members]
            max_steps = np.where(
                solution <= 0, current / np.maximum(current - solution, 1e-300), np.inf
            )
            repeats[active_set.members] = np.maximum(
                current + max_steps.min() * (solution - current), 0
            )
            repeats[active_set.members[max_steps.argmin()]] = 0
            active_set.remove(max_steps.argmin())
        repeats[active_set.members] = solution
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingStrategy]:
    """Pack chunks longest first, each where it leaves the least free space. Identical sequences are filled in bulk."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[PackingStrategy]] = defaultdict(list)
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity[capacity]
                ),
                window,
            )
            lengths, repeats = (
                by_capacity[capacity].pop()
                if capacity < window
                else PackingStrategy((), remaining)
            )
            per_sequence = min(capacity // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                PackingStrategy(lengths + (length,) * per_sequence, num_filled)
            )
            if lengths and num_filled < repeats:
                by_capacity[capacity].append(
                    PackingStrategy(lengths, repeats - num_filled)
                )
            remaining -= num_filled * per_sequence
    return [
        strategy
        for capacity in sorted(by_capacity)
        for strategy in by_capacity[capacity]
    ]


def plan_packing(histogram: np.ndarray) -> list[PackingStrategy]:
    """Return packing strategies that use each chunk exactly once.

    ``histogram[n]`` is the number of chunks of length ``n``, and its last index is the window size. Repeat
    counts are rounded down, then rounded up by largest fractional part while enough chunks remain. Leftover
    chunks are packed greedily.
    """
    combinations = exact_fit_combinations(histogram > 0)
    solution = nonnegative_least_squares(combinations, histogram)
    selected = sorted(np.flatnonzero(solution), key=lambda i: -(solution[i] % 1))
    remaining = histogram.astype(np.int64)
    repeats = dict.fromkeys(selected, 0)
    for rounded in (np.floor(solution), np.ceil(solution)):
        for i in selected:
            lengths, per_sequence = np.unique(
                combinations[combinations[:, i] > 0, i], return_counts=True
            )
            increment = min(
                int(rounded[i]) - repeats[i],
                int((remaining[lengths] // per_sequence).min()),
            )
            remaining[lengths] -= increment * per_sequence
            repeats[i] += increment
    exact_fits = [
        PackingStrategy(tuple(filter(None, combinations[:, i].tolist())), repeats[i])
        for i in selected
    ]
    return [
        strategy for strategy in exact_fits if strategy.repeats
    ] + best_fit_decreasing(remaining)
