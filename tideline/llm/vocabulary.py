"""Byte-level BPE tokenizer operations for Spark jobs: word splitting, word encoding and id-to-bytes lookup."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tideline.llm.arrays import to_binary_array
from tideline.llm.tokenizing import UNICODE_SPACE_LEAD_BYTES, splits_at_spaces
from tideline.llm.words import to_ragged_bytes

# Bytes that a byte-level vocabulary represents as the Latin-1 character with the same code point.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# A token never spans the boundary between a letter and one of these characters following it.
WORD_TERMINATORS = b".,;:!?\n"


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use consecutive code points starting at U+0100."""
    non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(code): byte for code, byte in enumerate(non_printable, 0x100)
    }


class Vocabulary:
    """A tokenizer built from a ``tokenizers`` JSON definition. Rejects tokenizers whose tokens could span words."""

    def __init__(self, definition: str):
        self.definition = definition
        added_tokens = json.loads(definition)["added_tokens"]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        is_plain = not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        added_tokens_intact = len(
            self.split(pa.array(self._added, pa.string())).flatten()
        ) == len(self._added)
        if not (
            splits_at_spaces(definition)
            and is_plain
            and added_tokens_intact
            and " " not in "".join(self._added)
        ):
            raise ValueError(
                "only a plain byte-level tokenizer can encode a text word by word"
            )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "_added": self._added}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The word cache outlives its model, so a worker would leak one cache per task.
        # Caching does little for deduplicated words anyway.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words whose concatenated token ids equal those of the whole text.

        Splits only where the tokenizer is guaranteed to: before a space that precedes a word, and between
        a letter and punctuation. The tokenizer applies any remaining splits when it encodes the word.
        """
        data, offsets = to_ragged_bytes(texts)
        can_start_word = np.arange(256) > ord(" ")
        can_start_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        is_delimiter = np.isin(np.arange(256), list(b" " + WORD_TERMINATORS))
        delimiters = np.flatnonzero(is_delimiter.take(data))
        follows_letter = (data.take(delimiters - 1, mode="clip") | 0x20) - np.uint8(
            ord("a")
        ) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        precedes_word = can_start_word.take(
            data.take(delimiters + 1, mode="clip")
        ) & ~is_boundary.take(delimiters + 1)
        is_boundary[delimiters] |= np.where(
            data.take(delimiters) == ord(" "), precedes_word, follows_letter
        )
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.string())
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets).astype(np.int32), words
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Special tokens in the input map to their own ids."""
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from each token id to its bytes."""
        byte_decoder = _build_byte_decoder()
        model_tokens = {
            token_id: token
            for token, token_id in json.loads(self.definition)["model"]["vocab"].items()
        }
        return {
            token_id: (
                bytes(map(byte_decoder.get, token))
                if byte_decoder.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in (
                model_tokens
                | {token_id: token for token, token_id in self._added.items()}
            ).items()
        }
