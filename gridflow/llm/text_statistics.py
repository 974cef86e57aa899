"""Document-level text statistics for quality filtering in any language with space-delimited words."""

import string

import numpy as np
from pyspark.sql import Column, SparkSession

from gridflow.llm.batches import Texts, segment_sums, make_text_udf

# Byte classes. All other bytes, including lower-case letters and non-ASCII bytes, are unclassified.
BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "full_stop_share": ".",
    "comma_share": ",",
    "exclamation_share": "!?",
    "separator_share": "|/\\\t_=-",
    "symbol_share": "#$%&*+<>@[]^`{}~",
    "line_feed_share": "\n",
}
STATISTICS = (
    "n_bytes",
    "n_words",
    "bytes_per_word",
    *BYTE_CLASSES,
    "short_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "repeated_triple_share",
    "repeated_line_share",
)
_BYTE_CLASS_TABLE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _tokenize(
    texts: Texts, is_delimiter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on delimiter bytes and return each token's text index, byte length and dictionary code."""
    is_token_start = ~is_delimiter
    is_token_start[1:] &= is_delimiter[:-1]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_token_start[text_starts] = ~is_delimiter[text_starts]
    is_token_byte = ~is_delimiter
    token_offsets = np.append(
        np.flatnonzero(is_token_start[is_token_byte]), np.count_nonzero(is_token_byte)
    )
    token_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_token_start), texts.offsets)
    )
    codes = (
        Texts(texts.data[is_token_byte], token_offsets)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()
    )
    return (
        np.repeat(np.arange(len(texts)), token_counts),
        np.diff(token_offsets),
        codes.astype(np.int64),
    )


def _count_duplicates(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate 40-bit codes in each text, excluding first occurrences."""
    pairs = np.sort(text_indices << 40 | codes)
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] >> 40, minlength=n_texts)


def _measure(texts: Texts) -> list[np.ndarray]:
    data, n_texts = texts.data, len(texts)
    byte_classes = _BYTE_CLASS_TABLE[data]
    classified_positions = np.flatnonzero(byte_classes)
    class_ids = byte_classes[classified_positions]
    class_offsets = np.searchsorted(classified_positions, texts.offsets)
    class_counts = [
        segment_sums(class_ids == class_id, class_offsets)
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]

    text_indices, word_lengths, word_codes = _tokenize(texts, data <= ord(" "))
    n_words = np.bincount(text_indices, minlength=n_texts)
    is_doubled = (word_codes[1:] == word_codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = (
        (word_codes[:-2] * 0x1000193 + word_codes[1:-1]) * 0x100000001B3
        + word_codes[2:]
    ) * 0x2545F4914F6CDD1D >> 24
    line_text_indices, _, line_codes = _tokenize(texts, data == ord("\n"))

    per_byte = 1 / np.maximum(texts.lengths, 1)
    per_word = 1 / np.maximum(n_words, 1)
    return [
        texts.lengths * 1.0,
        n_words * 1.0,
        texts.lengths * per_word,
        *(count * per_byte for count in class_counts),
        np.bincount(text_indices[word_lengths <= 3], minlength=n_texts) * per_word,
        np.bincount(text_indices[1:][is_doubled], minlength=n_texts) * per_word,
        (n_words - _count_duplicates(text_indices, word_codes, n_texts)) * per_word,
        _count_duplicates(
            text_indices[2:][in_same_text],
            trigram_hashes[in_same_text] & (1 << 40) - 1,
            n_texts,
        )
        * per_word,
        _count_duplicates(line_text_indices, line_codes, n_texts)
        / np.maximum(np.bincount(line_text_indices, minlength=n_texts), 1),
    ]


def text_statistics(spark: SparkSession, text: str) -> Column:
    """Return a struct column with one double field per name in STATISTICS. All are 0 for a null or empty text."""
    return make_text_udf(
        spark, _measure, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)
