"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of strings.

Based on Bauer, Cox and Rosone (2011) and their LCP extension with Sciortino (2012). Columns are processed from right
to left, and each step inserts the suffix starting at that column for every string that is long enough. A step is one
sequential scan of the file written by the previous step: it merges in the new symbols and counts symbol
occurrences to determine where the next suffixes are inserted.
"""

from typing import BinaryIO, NamedTuple

import numpy as np

from tideline.llm.arrays import counts_to_offsets
from tideline.llm.words import RaggedArray

# Number of file rows held in memory at a time.
CHUNK_ROWS = 1 << 18

# Sentinel symbol preceding each full string. It sorts first and matches nothing.
END = 0


class SuffixIndex(NamedTuple):
    """Suffix array and LCP array: the byte offset of each non-empty suffix in sorted order, and its LCP with
    the previous suffix. Ties go to the longer string, then to the earlier one."""

    starts: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """The suffixes inserted in one step, sorted by ``rows``, with their LCPs against the rows above and below."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    bounds = np.empty(2 * np.broadcast(starts, ends).size, np.int64)
    bounds[::2], bounds[1::2] = starts, ends
    return np.minimum.reduceat(values, bounds)[::2].astype(np.int64)


class _ScanState:
    """State accumulated during one scan. For each inserted suffix, tracks the rank of its symbol and the minimum LCP
    up to the previous and next occurrence of that symbol, or -1 if there is none."""

    def __init__(self, alphabet_size: int, num_insertions: int):
        self.seen = np.zeros(alphabet_size, np.int64)
        self.least_since = np.full(alphabet_size, -1)
        self.waiting = np.full(alphabet_size, num_insertions)
        self.ranks, self.above, self.below = np.full((3, num_insertions + 1), -1)

    def take(
        self,
        symbols: np.ndarray,
        common: np.ndarray,
        is_new: np.ndarray,
        insertion_ids: np.ndarray,
    ) -> None:
        order = np.argsort(symbols, kind="stable")
        symbol_starts = np.searchsorted(
            symbols, np.arange(len(self.seen), dtype=symbols.dtype), sorter=order
        )
        counts = np.diff(symbol_starts, append=len(symbols))
        common = np.append(common, np.full(2, np.iinfo(common.dtype).max, common.dtype))
        padded_end = len(symbols) + 1
        present = np.flatnonzero(counts)

        gap_minima = np.minimum(
            self.least_since[present],
            _range_minima(common, 0, order[symbol_starts[present]] + 1),
        )
        self.below[self.waiting[present]], self.waiting[present] = (
            gap_minima,
            len(self.below) - 1,
        )

        positions = np.flatnonzero(is_new.take(order))
        positions = positions[np.argsort(order[positions])]
        rows = order[positions]
        new_symbols = symbols[rows]
        ranks = positions - symbol_starts[new_symbols]
        is_first = ranks == 0
        is_last = ranks == counts[new_symbols] - 1
        above = _range_minima(
            common, np.where(is_first, 0, order[positions - 1] + 1), rows + 1
        )
        below = _range_minima(
            common,
            rows + 1,
            np.where(is_last, rows + 1, order.take(positions + 1, mode="clip")) + 1,
        )
        self.ranks[insertion_ids] = self.seen[new_symbols] + ranks
        self.above[insertion_ids] = np.where(
            is_first, np.minimum(above, self.least_since[new_symbols]), above
        )
        self.below[insertion_ids] = np.where(is_last, -1, below)

        self.waiting[new_symbols[is_last]] = insertion_ids[is_last]
        self.seen += counts
        self.least_since = np.minimum(self.least_since, common.min())
        self.least_since[present] = _range_minima(
            common, order[(symbol_starts + counts - 1)[present]] + 1, padded_end
        )


def _insert_column(
    source: BinaryIO,
    target: BinaryIO,
    total: int,
    inserts: _Insertions,
    symbols: np.ndarray,
    dtype: np.dtype,
    scan: _ScanState,
) -> None:
    """Copy ``source`` to ``target``, merging in the inserted rows to give ``total`` rows."""
    source.seek(0)
    target.seek(0)
    raw_dtype = np.dtype(f"u{dtype.itemsize}")
    for start in range(0, total, CHUNK_ROWS):
        end = min(start + CHUNK_ROWS, total)
        in_chunk = np.arange(*np.searchsorted(inserts.rows, [start, end]))
        next_in_chunk = slice(*np.searchsorted(inserts.rows, [start - 1, end - 1]))
        is_new = np.zeros(end - start, bool)
        is_new[inserts.rows[in_chunk] - start] = True
        chunk = np.empty(end - start, dtype)
        chunk.view(raw_dtype)[~is_new] = np.frombuffer(
            source.read((end - start - len(in_chunk)) * dtype.itemsize), raw_dtype
        )
        chunk["symbol"][inserts.rows[in_chunk] - start] = symbols[in_chunk]
        chunk["common"][inserts.rows[in_chunk] - start] = inserts.above[in_chunk]
        chunk["common"][inserts.rows[next_in_chunk] + 1 - start] = inserts.below[
            next_in_chunk
        ]
        target.write(chunk.view(np.uint8))
        scan.take(
            np.ascontiguousarray(chunk["symbol"]), chunk["common"], is_new, in_chunk
        )


def _recover_suffix_starts(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover suffix offsets by following the LF mapping backwards from each string's empty suffix."""
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    starts = np.empty(len(symbols), np.int64)
    rows = np.arange(len(ends))
    positions = ends
    while len(rows):
        starts[rows] = positions
        is_active = symbols[rows] != END
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return starts


def build_suffix_index(
    strings: RaggedArray, files: tuple[BinaryIO, BinaryIO]
) -> SuffixIndex:
    """Sort the suffixes of one or more byte strings. The two ``files`` alternate as input and output."""
    lengths = strings.counts
    ends = strings.offsets[1:]
    codes = np.cumsum(np.bincount(strings.values, minlength=256) > 0)
    field_dtype = np.min_scalar_type(max(codes[-1], lengths.max()))
    record_dtype = np.dtype([("symbol", field_dtype), ("common", field_dtype)])
    text = np.append(codes[strings.values], END)

    by_length = np.argsort(-lengths, kind="stable")
    length_offsets = counts_to_offsets(np.bincount(lengths)[::-1])
    inserts, total, (source, target) = (
        _Insertions(*np.empty((4, 0), np.int64)),
        0,
        files,
    )
    for column, start, end in zip(
        range(lengths.max(), -1, -1), length_offsets, length_offsets[1:]
    ):
        # A string's first insertion is its empty suffix, which sorts before all others.
        empty_suffixes = _Insertions(
            by_length[start:end],
            np.arange(start, end),
            *np.zeros((2, end - start), np.int64),
        )
        inserts = _Insertions(*map(np.append, empty_suffixes, inserts))
        symbols = (
            text[strings.offsets[inserts.strings] + column - 1] * (column > 0)
        ).astype(field_dtype)
        total += len(symbols)
        scan = _ScanState(codes[-1] + 1, len(symbols))
        _insert_column(source, target, total, inserts, symbols, record_dtype, scan)
        source, target = target, source

        scan.seen[END] = np.count_nonzero(lengths >= column - 1)
        order = np.argsort(symbols, kind="stable")
        rows = counts_to_offsets(scan.seen)[symbols[order]] + scan.ranks[order]
        inserts = _Insertions(
            inserts.strings[order], rows, scan.above[order] + 1, scan.below[order] + 1
        )

    source.seek(0)
    table = np.frombuffer(source.read(total * record_dtype.itemsize), record_dtype)
    starts = _recover_suffix_starts(table["symbol"], ends[by_length])
    return SuffixIndex(starts[len(lengths) :], table["common"][len(lengths) :])
