"""Encode texts as sequences of fixed-width word hashes, so that all n-grams of a given size have equal byte length."""

import numpy as np
from xxhash import xxh3_64_intdigest

from gridflow.llm.batches import Texts

CODE_BYTES = 8
_WHITESPACE_SEQUENCES = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [sequence[0] for sequence in _WHITESPACE_SEQUENCES]
)


def _whitespace_mask(texts: Texts) -> np.ndarray:
    """Return a mask of the whitespace bytes in the data, with a True sentinel after the last byte."""
    data = texts.data
    is_whitespace = np.append(
        (data >= 0x09) & (data <= 0x0D) | (data >= 0x1C) & (data <= 0x20), True
    )
    positions = np.flatnonzero(data >= 0xC2)
    positions = positions[_IS_WHITESPACE_LEAD_BYTE[data[positions]]]
    remaining_bytes = (
        texts.offsets[np.searchsorted(texts.offsets, positions, "right")] - positions
    )
    prefixes = data[positions].astype(int)
    for width in (2, 3):
        prefixes = prefixes << 8 | data.take(positions + width - 1, mode="clip")
        whitespace_codes = [
            int.from_bytes(sequence, "big")
            for sequence in _WHITESPACE_SEQUENCES
            if len(sequence) == width
        ]
        is_whitespace[
            positions[
                np.isin(prefixes, whitespace_codes) & (remaining_bytes >= width), None
            ]
            + np.arange(width)
        ] = True
    return is_whitespace


def find_word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the data, splitting on Unicode whitespace."""
    is_whitespace = _whitespace_mask(texts)
    follows_boundary = np.roll(is_whitespace, 1)
    is_boundary = is_whitespace.copy()
    follows_boundary[texts.offsets] = is_boundary[texts.offsets] = True
    return (
        np.flatnonzero(~is_whitespace & follows_boundary),
        np.flatnonzero(~is_whitespace[:-1] & is_boundary[1:]) + 1,
    )


def word_codes(texts: Texts) -> Texts:
    """Encode each text as the concatenated 64-bit hashes of its words."""
    starts, ends = find_word_spans(texts)
    words_and_separators = Texts(
        texts.data, np.concatenate([[0], np.stack([starts, ends], axis=1).ravel()])
    ).to_arrow()
    words = words_and_separators.take(
        np.arange(1, len(words_and_separators), 2)
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, Texts.of(words.dictionary).to_list()), "<u8"
    )
    return Texts(
        hashes[words.indices.to_numpy()].view(np.uint8),
        np.searchsorted(starts, texts.offsets) * CODE_BYTES,
    )
