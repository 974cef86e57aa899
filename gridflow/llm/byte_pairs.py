"""Byte-level BPE encoding and decoding, using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible: running BPE on just
their bytes reproduces those two tokens. The encoder therefore never runs merges over a whole piece. It picks the
longest token compatible with the previous one, and backtracks when there is none. Every prefix has a unique encoding,
so a position that has failed is never retried, and the running time is linear in the length of the piece.
"""

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gridflow.llm.batches import Texts, flatten_list_array, with_text_fields
from gridflow.llm.words import (
    WordCache,
    cut_words,
    to_id_list_array,
    pack_ids,
    pretokenize,
)
from gridflow.llm.workers import BroadcastTokenizer
from gridflow.shipping import ship_package

MAX_CACHED_PAIRS = 1 << 18
REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class BacktrackingCodec:
    """BPE codec built from a rank file, which has one base64-encoded token and its rank per line.

    The Aho-Corasick automaton matches characters, so tokens and pieces are stored as Latin-1 strings, with one
    character per byte.
    """

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line.strip())
        self._rank_of = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        if any(chr(byte) not in self._rank_of for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self._automaton = ahocorasick.Automaton()
        self._unknown = max(self._rank_of.values()) + 1
        decode_table = [REPLACEMENT_BYTES] * (self._unknown + 1)
        for token, rank in self._rank_of.items():
            self._automaton.add_word(token, token)
            decode_table[rank] = token.encode("latin-1")
        self._automaton.make_automaton()
        self._bytes_of = pa.array(decode_table, pa.large_binary())
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)
        self._memo = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, in order, and each text's offset into them."""
        words = cut_words(texts)
        return words.gather_ids(self._memo.values(words.distinct))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        in_range = (ids >= 0) & (ids < self._unknown)
        tokens = Texts.of(
            self._bytes_of.take(np.where(in_range, ids, self._unknown).astype(np.int64))
        )
        return Texts(tokens.data, tokens.offsets[offsets]).to_arrow().cast(pa.binary())

    def _encode_word(self, word: bytes) -> bytes:
        pieces = (
            piece.encode().decode("latin-1")
            for piece in pretokenize(word.decode(errors="replace"))
        )
        return pack_ids(
            [
                self._rank_of[token]
                for piece in pieces
                for token in self._encode_piece(piece)
            ]
        )

    def _encode_piece(self, piece: str) -> list[str]:
        if piece in self._rank_of:
            return [piece]
        # Matches are ordered by end index, so each position's candidates form a stack with the longest on top.
        candidates: list[list[str]] = [[] for _ in piece]
        for end_index, token in self._automaton.iter(piece):
            candidates[end_index + 1 - len(token)].append(token)
        tokens, position = [""], 0
        while position < len(piece):
            if not candidates[position]:
                position -= len(tokens.pop())
            elif self._compatible(tokens[-1], token := candidates[position].pop()):
                tokens.append(token)
                position += len(token)
        return tokens[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on the two tokens' bytes reproduces both tokens, or just `right` if `left` is empty."""
        parts = list(left + right)
        get_rank = self._rank_of.get
        unknown_rank = self._unknown
        ranks = [
            get_rank(first + second, unknown_rank)
            for first, second in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < unknown_rank:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], unknown_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], unknown_rank)
        return parts == ([left, right] if left else [right])


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", decode_again: bool = False
) -> DataFrame:
    """Tokenize each text into an `ids` column, in one pass without a shuffle. No special tokens are added.

    With `decode_again`, the same worker also decodes the ids back to bytes in a `decoded` column. Null and empty texts
    yield no ids, and very long texts are not truncated. All rows are kept, including duplicates, and empty input gives
    empty output. Existing columns with the same names as the new ones are replaced.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, ranks_path, BacktrackingCodec)

    def encode(texts: Texts) -> list[pa.Array]:
        codec = tokenizer.load()
        encoded = codec.encode(texts)
        return (
            [to_id_list_array(*encoded), codec.decode(*encoded)]
            if decode_again
            else [to_id_list_array(*encoded)]
        )

    return with_text_fields(
        docs,
        text_col,
        encode,
        "ids array<int>" + (", decoded binary" if decode_again else ""),
    )


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token ids to bytes, adding or replacing the `decoded` column.

    A null list decodes to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD.
    """
    ship_package(df.sparkSession)
    tokenizer = BroadcastTokenizer(df.sparkSession, ranks_path, BacktrackingCodec)

    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.load().decode(*flatten_list_array(id_lists))

    return df.withColumn("decoded", arrow_udf(decode, "binary")(ids_col))
