"""Sparse term-count matrices and their exact integer products, computed with dense floating-point tiles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridflow.llm.batches import Texts, lengths_to_offsets, positions_within_groups

# A tile product sums at most 2^11 terms, each a digit below 2^22 times an impact below 2^20. Every partial sum is
# therefore an integer below 2^53, which a double represents exactly regardless of the BLAS summation order.
TILE_TERMS = 1 << 11
DIGIT_BITS = 22
MAX_IMPACT = (1 << 20) - 1

# Maps each byte to its lowercase form, or to 0 for term delimiters (all non-alphanumeric ASCII characters).
_TERM_BYTE_TABLE = np.array(
    [
        ord(bytes([code]).lower()) * (code > 127 or chr(code).isalnum())
        for code in range(256)
    ],
    "u1",
)


def split_terms(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the term count of each text."""
    normalized = _TERM_BYTE_TABLE[texts.data]
    is_term_byte = normalized != 0
    is_term_start = np.append(True, ~is_term_byte)
    is_term_start[texts.offsets] = True
    is_term_start = is_term_start[:-1] & is_term_byte
    term_bytes = normalized[is_term_byte]
    terms = Texts(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    ).to_arrow()
    return terms, np.diff(np.searchsorted(np.flatnonzero(is_term_start), texts.offsets))


@dataclass(frozen=True)
class Postings:
    """A sparse (COO) matrix of `n_rows` by vocabulary size, with `values[i]` at row `rows[i]` and term `terms[i]`."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, terms: pa.Array, row_ids: np.ndarray, n_rows: int, vocabulary: pa.Array
    ) -> "Postings":
        """Count term frequencies per row, with entries sorted by row. Out-of-vocabulary terms are ignored."""
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        pairs, counts = np.unique(
            row_ids[term_ids >= 0].astype(np.int64) << 32 | term_ids[term_ids >= 0],
            return_counts=True,
        )
        return cls(n_rows, pairs >> 32, pairs & 0xFFFFFFFF, counts)

    def offsets(self) -> np.ndarray:
        """Return the start offset of each row. Entries must be sorted by row."""
        return lengths_to_offsets(np.bincount(self.rows, minlength=self.n_rows))

    def row_tiles(self, tile_rows: int) -> Iterator[tuple[np.ndarray, "Postings"]]:
        """Yield the row indices and the entries, sorted by term, for each tile of `tile_rows` rows."""
        offsets = self.offsets()
        for start in range(0, self.n_rows, tile_rows):
            stop = min(start + tile_rows, self.n_rows)
            entries = slice(offsets[start], offsets[stop])
            tile = Postings(
                stop - start,
                self.rows[entries] - start,
                self.terms[entries],
                self.values[entries],
            )
            yield np.arange(start, stop), tile.by_term()

    def by_term(self) -> "Postings":
        order = np.argsort(self.terms)
        return Postings(
            self.n_rows, self.rows[order], self.terms[order], self.values[order]
        )

    def dense(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Return a dense matrix of shape (`len(terms)`, `n_rows`). Entries must be sorted by term."""
        starts = np.searchsorted(self.terms, terms)
        lengths = np.searchsorted(self.terms, terms, "right") - starts
        entries = np.repeat(starts, lengths) + positions_within_groups(lengths)
        tile = np.zeros((len(terms), self.n_rows), dtype)
        tile[np.repeat(np.arange(len(terms)), lengths), self.rows[entries]] = (
            self.values[entries]
        )
        return tile


def exact_inner_products(weights: Postings, impacts: Postings) -> np.ndarray:
    """Return the inner product of every row of `weights` with every row of `impacts`, as 64-bit integers.

    Both inputs must be non-negative and sorted by term, and no impact may exceed `MAX_IMPACT`. Tiles include only the
    terms present in both inputs. Weights wider than `DIGIT_BITS` bits are multiplied one digit at a time.
    """
    terms = np.unique(weights.terms)
    terms = terms[
        np.searchsorted(impacts.terms, terms)
        < np.searchsorted(impacts.terms, terms, "right")
    ]
    scores = np.zeros((weights.n_rows, impacts.n_rows), np.int64)
    for start in range(0, len(terms), TILE_TERMS):
        tile_terms = terms[start : start + TILE_TERMS]
        weight_tile = weights.dense(tile_terms, np.int64)
        impact_tile = impacts.dense(tile_terms, np.float64)
        for shift in range(0, int(weight_tile.max()).bit_length(), DIGIT_BITS):
            digits = (weight_tile >> shift) & ((1 << DIGIT_BITS) - 1)
            scores += (digits.astype(np.float64).T @ impact_tile).astype(
                np.int64
            ) << shift
    return scores
