"""Compact tracking of every load ID applied to a table, for idempotent loads.

An ID is parsed into a source and a trailing sequence number, as in ``clicks-1041``. Each source's completed numbers
are stored as ranges, so consecutive IDs only ever need one range, and late or skipped loads are still accepted.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from tideline.sources.change import Change

# Number of recent IDs stored individually before they are compacted into ranges. Concurrent loads
# conflict only during compaction.
MAX_UNCOMPACTED_IDS = 100

# Inclusive [first, last] ranges of sequence numbers, keyed by source.
LoadIdRanges = dict[str, list[list[int]]]


def record_load(change: Change, table: str, load_id: str | None) -> bool:
    """Record the load ID in the change, or return False if the load was already applied to the table."""
    if load_id is None:
        return True
    markers = change.base.layout.marks
    prefix = f"load/{table}/"
    ranges_key = f"loads/{table}"
    ranges, (source, number) = markers.get(ranges_key, {}), _parse_load_id(load_id)
    if prefix + load_id in markers or any(
        first <= number <= last for first, last in ranges.get(source, ())
    ):
        return False
    uncompacted_markers = [marker for marker in markers if marker.startswith(prefix)]
    if len(uncompacted_markers) >= MAX_UNCOMPACTED_IDS:
        ranges = _merge_into_ranges(
            ranges, (marker.removeprefix(prefix) for marker in uncompacted_markers)
        )
        for marker in uncompacted_markers:
            change.mark(marker, None)
    # Write the ranges even if unchanged, so that this load retries if a concurrent load compacts its ID.
    change.mark(ranges_key, ranges or None)
    change.mark(prefix + load_id, True)
    return True


def _parse_load_id(load_id: str) -> tuple[str, int]:
    """Split a load ID into its source and sequence number.

    Leading zeros stay with the source and an ID without a number gets -1, so distinct IDs never collide.
    """
    source, digits = re.fullmatch(r"(.*?)([1-9][0-9]*|0)?", load_id, re.DOTALL).groups()
    return source, int(digits or -1)


def _merge_into_ranges(ranges: LoadIdRanges, load_ids: Iterable[str]) -> LoadIdRanges:
    existing = [
        (source, *bounds)
        for source, source_ranges in ranges.items()
        for bounds in source_ranges
    ]
    merged = defaultdict(list)
    for source, first, last in sorted(
        existing
        + [(source, number, number) for source, number in map(_parse_load_id, load_ids)]
    ):
        if merged[source] and merged[source][-1][1] + 1 == first:
            merged[source][-1][1] = last
        else:
            merged[source].append([first, last])
    return dict(merged)
