"""Split texts into words that can be tokenized independently, so that each distinct word is tokenized only once."""

import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import regex

from gridflow.llm.batches import Texts

# Pre-tokenization pattern for byte-level BPE. Merges never cross the boundary of a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

pretokenize = regex.compile(SPLIT_PATTERN).findall


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Text `i` is the concatenation of `distinct[code]` over `codes[offsets[i]:offsets[i + 1]]`."""

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    def gather_ids(self, packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in text order and the per-text offsets, given the packed ids of each distinct word."""
        gathered = Texts.of(pa.array(packed_ids, pa.large_binary()).take(self.codes))
        return gathered.data.view("<i4"), gathered.offsets[self.offsets] // 4


def cut_words(texts: Texts) -> DictionaryEncodedWords:
    """Split before a space or line feed not preceded by whitespace, and before `.` or `,` after an ASCII letter.

    No match of SPLIT_PATTERN spans these boundaries or looks ahead across them.
    """
    data = texts.data
    is_word_start = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_bytes = data[space_positions - 1]
    maybe_multibyte_space = (prev_bytes >= 0x80) & np.isin(
        data[np.maximum(space_positions - 2, 0)], _MULTIBYTE_SPACE_BYTES
    )
    is_word_start[space_positions[(prev_bytes > ord(" ")) & ~maybe_multibyte_space]] = (
        True
    )
    punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lowercased = data[punctuation_positions - 1] | 0x20
    is_word_start[
        punctuation_positions[
            (prev_lowercased >= ord("a")) & (prev_lowercased <= ord("z"))
        ]
    ] = True
    is_word_start[texts.offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    encoded = Texts(data, word_offsets).to_arrow().dictionary_encode()
    distinct_words = Texts.of(encoded.dictionary).to_list()
    return DictionaryEncodedWords(
        distinct_words,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, texts.offsets),
    )


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


def to_id_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class WordCache:
    """Cache of `compute` results for short words. It is cleared when full to bound memory usage."""

    MAX_WORDS = 1_300_000
    MAX_WORD_BYTES = 48

    def __init__(self, compute: Callable[[list[bytes]], Iterable[Any]]):
        self._compute = compute
        self._known: dict[bytes, Any] = {}

    def values(self, words: list[bytes], max_words: int = MAX_WORDS) -> list[Any]:
        results = list(map(self._known.get, words))
        missing = [index for index, value in enumerate(results) if value is None]
        if len(self._known) + len(missing) > max_words:
            self._known.clear()
        for index, value in zip(
            missing, self._compute([words[index] for index in missing]), strict=True
        ):
            results[index] = value
            if len(words[index]) <= self.MAX_WORD_BYTES:
                self._known[words[index]] = value
        return results
