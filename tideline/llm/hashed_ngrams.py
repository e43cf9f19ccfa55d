"""Hash the word n-grams of a batch of texts into CRC-32 buckets without materializing the n-grams.

Each n-gram's checksum extends that of its (n-1)-gram prefix, so each word is read once per n-gram length.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.arrays import counts_to_offsets, concat_ranges
from tideline.llm.words import RaggedArray, to_ragged_bytes, find_runs

# Words consist of digits, lowercase ASCII letters and any non-ASCII characters.
IS_WORD_BYTE = np.array(
    [byte > 0x7F or chr(byte).isdigit() or chr(byte).islower() for byte in range(256)]
)

# CRC-32 lookup table: the result of feeding each byte into a zeroed register.
CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)

# Words up to this length are vectorized, one byte position at a time; longer words are hashed individually.
SHORT_WORD_BYTES = 48


def _update_crc(registers: np.ndarray, data: np.ndarray | int) -> np.ndarray:
    return CRC_TABLE.take(registers.astype(np.uint8) ^ data) ^ (registers >> 8)


class _WordBytes:
    """The words of a batch, laid out so that each word can update its own CRC register."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        is_long = ends - starts > SHORT_WORD_BYTES
        lengths = np.where(is_long, 0, ends - starts).astype(np.uint8)
        self._longest_first = np.argsort(~lengths, kind="stable")
        column_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sorted_starts = starts[self._longest_first]
        self._columns = [
            data[offset:].take(sorted_starts[:count])
            for offset, count in enumerate(column_sizes)
        ]
        self._long = {
            word_idx: data[starts[word_idx] : ends[word_idx]]
            for word_idx in np.flatnonzero(is_long)
        }

    def appended_to(self, registers: np.ndarray) -> np.ndarray:
        sorted_registers = registers[self._longest_first]
        result = np.empty_like(registers)
        for column in self._columns:
            sorted_registers[: len(column)] = _update_crc(
                sorted_registers[: len(column)], column
            )
        result[self._longest_first] = sorted_registers
        for word_idx, word_bytes in self._long.items():
            result[word_idx] = ~np.uint32(zlib.crc32(word_bytes, ~registers[word_idx]))
        return result


def ngram_buckets(
    texts: pa.Array, max_n: int, num_buckets: int
) -> Iterator[RaggedArray]:
    """Yield the buckets of each text's word n-grams for n = 1 to ``max_n``, after lowercasing A-Z.

    The bucket is the CRC-32 of the words' UTF-8 bytes, joined by single spaces, modulo ``num_buckets``.
    """
    data = to_ragged_bytes(pc.ascii_lower(texts))
    words = find_runs(IS_WORD_BYTE.take(data.values), data.offsets)
    word_bytes = _WordBytes(data.values, words.starts, words.ends)
    registers = np.full(len(words.starts), 0xFFFFFFFF, np.uint32)
    for prefix_length in range(max_n):
        # Each register now holds the CRC of the n-gram ending at its word; n-grams that span texts are dropped.
        registers = word_bytes.appended_to(registers)
        counts = np.maximum(np.diff(words.offsets) - prefix_length, 0)
        checksums = ~registers[
            concat_ranges(words.offsets[:-1] + prefix_length, counts)
        ]
        yield RaggedArray(checksums % np.uint32(num_buckets), counts_to_offsets(counts))
        registers = _update_crc(np.roll(registers, 1), ord(" "))
