"""Plan one advance of a family's sliding window: partitions to purge and boundaries to drop or add."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import pairwise

from tideline.functions.boundaries import Boundaries, Boundary
from tideline.functions.periods import Unit
from tideline.functions.time_keys import time_to_key
from tideline.plans.policy import PLACEHOLDER_OFFSET, Policy, start_of_day

# Fallback key widths for an integer partition function with no valid boundary to infer the width from.
DEFAULT_KEY_WIDTHS = {
    Unit.YEAR: 6,
    Unit.QUARTER: 6,
    Unit.MONTH: 6,
    Unit.WEEK: 8,
    Unit.DAY: 8,
    Unit.HOUR: 10,
}


@dataclass(frozen=True)
class Slide:
    """The sliding-window changes that ``policy`` requires for ``boundaries`` as of ``now``.

    ``occupied`` holds expired partitions that cannot be purged yet; merging stops before the oldest of them.
    """

    boundaries: Boundaries
    policy: Policy
    now: datetime
    occupied: frozenset[int] = frozenset()

    @cached_property
    def expired(self) -> list[int]:
        """The partitions to purge, oldest first."""
        return self.boundaries.expired(self.policy.cutoff(self.now))

    @cached_property
    def tail(self) -> list[datetime]:
        """The boundary times before the retention cutoff."""
        times = self.boundaries.times
        return sorted({times[number] for number in self.expired})

    @cached_property
    def head(self) -> list[datetime]:
        """The boundary times after the start of today."""
        today = start_of_day(self.now)
        return sorted({end for end in self.boundaries.times.values() if end > today})

    @cached_property
    def merges(self) -> list[Boundary]:
        """The expired boundaries to drop. The latest is kept to separate late-arriving rows from live data."""
        if not self.policy.merge:
            return []
        first_occupied = min(self.occupied, default=self.boundaries.numbers.stop)
        mergeable_partitions = [
            number for number in self.expired if number < first_occupied
        ]
        return sorted(
            map(self.boundaries.upper, mergeable_partitions),
            key=self.boundaries.time_of,
        )[:-1]

    @cached_property
    def anchor(self) -> datetime:
        """The starting point for new boundaries: the last non-placeholder future one, or else the next period."""
        has_placeholder = self.head and self.head[-1] > self.now + PLACEHOLDER_OFFSET
        future_times = self.head[:-1] if has_placeholder else self.head
        return (
            future_times[-1]
            if future_times
            else self.policy.unit.start(self.now, ahead=1)
        )

    @cached_property
    def splits(self) -> list[Boundary]:
        """The boundaries to add, oldest first. Gaps up to the anchor are never backfilled."""
        if not self.policy.split:
            return []
        required_times = self.policy.unit.series(
            self.anchor, self.policy.target(self.now)
        )[1:]
        new_boundaries = set(required_times).difference(self.head)
        if self.boundaries.is_integer:
            width = self._key_width()
            new_boundaries = {
                time_to_key(timestamp, width) for timestamp in new_boundaries
            }.difference(self.boundaries.values)
        return sorted(new_boundaries)

    @property
    def outcome(self) -> Boundaries:
        """The boundaries after applying the merges and splits."""
        return self.boundaries.changed(add=self.splits, drop=self.merges)

    def remarks(self) -> list[str]:
        """Report gaps and unexpected boundary counts in ``tail`` and ``head`` without repairing them."""
        ordinal, messages = self.policy.unit.ordinal, []
        for section, times, expected_count in (
            ("tail", self.tail, self.policy.days_to_keep),
            ("head", self.head, self.policy.partitions_ahead),
        ):
            messages += [
                f"gap in the {section} from {earlier} to {later}"
                for earlier, later in pairwise(times)
                if ordinal(later) - ordinal(earlier) != 1
            ]
            if len(times) != expected_count:
                messages.append(
                    f"{len(times)} boundaries in the {section}, against {expected_count}"
                )
        return messages

    def _key_width(self) -> int:
        valid_times = self.boundaries.times
        if not valid_times:
            return DEFAULT_KEY_WIDTHS[self.policy.unit]
        return len(str(self.boundaries.upper(min(valid_times))))
