"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tideline.llm.arrays import counts_to_offsets, concat_ranges
from tideline.llm.words import RaggedArray, to_ragged_bytes

# Number of words whose token ids a task caches. The cache is cleared once it grows past this size.
WORD_CACHE_SIZE = 1_000_000

WORDS_PER_CALL = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def splits_at_spaces(definition: str) -> bool:
    """Return whether the tokenizer is plain byte-level, so it always splits before the space preceding a word."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by non-whitespace, with one extra entry for the end of the data."""
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[UNICODE_SPACE_LEAD_BYTES] = False
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    starts = np.zeros(len(data) + 1, bool)
    starts[spaces[is_non_whitespace[data[spaces + 1]]]] = True
    return starts


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer. Special tokens in the input are encoded as ordinary text."""

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = RaggedArray(np.empty(0, np.uint32), np.zeros(1, np.int64))

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.concatenate([np.empty(0, np.uint32), *ids]),
            counts_to_offsets([len(arr) for arr in ids]),
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words in batches, using byte lengths to map the token ids back to each word."""
        data, offsets = to_ragged_bytes(words)
        joins_previous = _word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        joins_previous[::WORDS_PER_CALL] = False
        ids = self._encode_each(
            _to_string_array(
                data, np.append(offsets[:-1][~joins_previous], offsets[-1])
            )
        ).values
        ends = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets[1:]
        ) + len(self._ids.values)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, ids]),
            np.concatenate([self._ids.offsets, ends]),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, identical to those from tokenizing the whole text at once."""
        if not self._by_word:
            return self._encode_each(texts)
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        data, offsets = to_ragged_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(data, boundaries).dictionary_encode()

        cache_indices = (
            pc.index_in(words.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        cache_indices = cache_indices[words.indices.to_numpy()]
        counts = self._ids.counts[cache_indices]
        ids = self._ids.values[concat_ranges(self._ids.offsets[cache_indices], counts)]
        return RaggedArray(
            ids, counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )
