"""Count byte-level BPE tokens without encoding: a pre-token's count is its byte length minus its number of merges."""

import json
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from gridflow.llm.batches import Texts, segment_sums, with_text_fields
from gridflow.llm.words import WordCache, cut_words, pretokenize
from gridflow.llm.workers import BroadcastTokenizer


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class BPETokenCounter:
    """Token counter for a byte-level BPE tokenizer in the JSON format of the `tokenizers` library."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            model["type"] != "BPE"
            or model.get("ignore_merges")
            or spec["normalizer"]
            or not is_supported
        ):
            raise ValueError(
                "Token counts need a byte-level BPE tokenizer without normalizer or prefix space"
            )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        if any(regex.search(r"[\s.,]", token) for token in special_tokens):
            raise ValueError(
                "Special tokens must hold no white space, full stop or comma"
            )

        vocab = model["vocab"]
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._symbol_of_byte = [vocab[symbol] for symbol in _build_byte_alphabet()]
        self._rank_of = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merge_pairs)
        }
        self._merged = [vocab[left + right] for left, right in merge_pairs]
        self._split_specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        ).split
        self._memo = WordCache(lambda words: map(self._count_word, words))

    def count(self, texts: Texts) -> np.ndarray:
        words = cut_words(texts)
        return segment_sums(
            np.array(self._memo.values(words.distinct), np.int64)[words.codes],
            words.offsets,
        )

    def _count_word(self, word: bytes) -> int:
        parts = self._split_specials(word.decode(errors="replace"))
        pretokens = [
            pretoken.encode() for part in parts for pretoken in pretokenize(part)
        ]
        return (
            len(parts)
            - 1
            + sum(
                len(pretoken) - self._count_merges(pretoken) for pretoken in pretokens
            )
        )

    def _count_merges(self, pretoken: bytes) -> int:
        """Count BPE merges in O(n log n) by merging the lowest-ranked, leftmost pair until none remains.

        Symbols form a doubly linked list with a None sentinel at each end. Stale heap entries are detected by a rank
        mismatch and skipped.
        """
        get_rank = self._rank_of.get
        symbols = [None, *map(self._symbol_of_byte.__getitem__, pretoken), None]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        ranks = list(map(get_rank, zip(symbols, symbols[1:])))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            n_merges += 1
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right], ranks[removed_pos] = right, pos, None
            symbols[pos] = symbol = self._merged[rank]
            ranks[left] = rank = get_rank((symbols[left], symbol))
            if rank is not None:
                heappush(heap, (rank, left))
            ranks[pos] = rank = get_rank((symbol, symbols[right]))
            if rank is not None:
                heappush(heap, (rank, pos))
        return n_merges


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for each text, in one pass without a shuffle.

    A special token that appears in a text counts as one token, and no special tokens are added. Null and empty texts
    count as 0, and long texts are not truncated. All rows are preserved, including duplicates, and an empty input
    gives an empty result. Existing columns with the same names are replaced.
    """
    counter = BroadcastTokenizer(docs.sparkSession, tokenizer_path, BPETokenCounter)
    return with_text_fields(
        docs,
        text,
        lambda texts: (texts.lengths, counter.load().count(texts)),
        "n_bytes long, n_tokens long",
    )
