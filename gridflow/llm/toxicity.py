"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text contributes the
inner product of their vectors. This captures interactions that a linear model cannot, such as an insult scoring
higher when the text also mentions a group.
"""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_get,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    flatten,
    from_json,
    left,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    size,
    transform,
    xxhash64,
)

from gridflow.llm.batches import (
    flatten_list_array,
    lengths_to_offsets,
    iter_bounded_slices,
)
from gridflow.llm.labels import sample_training_docs
from gridflow.llm.steps import steps
from gridflow.llm.workers import release_memory
from gridflow.shipping import ship_package
from gridflow.workspace import create_local_dataframe

STEM_LENGTHS = (3, 5)
_TERMS_PER_CHUNK = 1 << 19
_FIT_THREADS, _TERMS_PER_THREAD = 6, 6000
_MAX_BITMAP_WORDS = 1 << 16
_PARAMETERS_SCHEMA = "vocabulary array<long>, bias array<double>, weights array<double>, factors array<double>"
# Log-likelihood ratio up to which a term's association with the label may be chance, and the extra penalty it gets.
_CHANCE_EVIDENCE, _CHANCE_PENALTY = 6, 1.0

# One int32 array per text, holding the vocabulary indices of its distinct terms.
Sample = list[np.ndarray]


def hash_terms(text: str) -> Column:
    """Return 64-bit hashes of a text's distinct lower-cased words and their stems, which generalize to unseen forms."""

    def hash_word_and_stems(word: Column) -> Column:
        stems = (
            xxhash64(lit(length), left(word, lit(length))) for length in STEM_LENGTHS
        )
        return array(xxhash64(word), *stems)

    words = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return flatten(transform(array_distinct(words), hash_word_and_stems))


def _prefilter_terms(terms: Column, vocabulary: np.ndarray) -> Column:
    """Filter to distinct terms in `vocabulary` with a bounded-size bitmap in the JVM. A few false positives remain.

    Most terms in a text have no weight. Without this filter, a batch would be several times the size of its texts.
    """
    n_words = min(1 << (len(vocabulary) // 4).bit_length(), _MAX_BITMAP_WORDS)
    bitmap_words = np.zeros(n_words, np.int64)
    np.bitwise_or.at(
        bitmap_words, (vocabulary >> 6) & (n_words - 1), 1 << (vocabulary & 63)
    )
    bitmap = from_json(lit(json.dumps(bitmap_words.tolist())), "array<bigint>")

    def is_in_bitmap(term: Column) -> Column:
        bitmap_word = bitmap[shiftright(term, 6).bitwiseAND(n_words - 1).cast("int")]
        return bit_get(bitmap_word, term.bitwiseAND(63).cast("int")) == 1

    return array_distinct(F.filter(terms, is_in_bitmap))


def _lookup_terms(
    vocabulary: np.ndarray, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each row's distinct terms found in the sorted `vocabulary`."""
    values, offsets = flatten_list_array(terms)
    term_indices = pc.index_in(values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(term_indices >= 0)
    pairs = np.sort(
        (np.searchsorted(offsets, matched, "right") - 1) << 32 | term_indices[matched]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class FactorizationMachine:
    """Factorization machine over binary term-presence features. Terms outside `vocabulary` are ignored."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, terms: pa.Array) -> np.ndarray:
        rows, term_indices = _lookup_terms(self.vocabulary, terms)
        adjusted_weights = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        logits = self.bias + np.bincount(
            rows, adjusted_weights[term_indices], len(terms)
        )
        for factor in self.factors.T:
            logits += 0.5 * np.bincount(rows, factor[term_indices], len(terms)) ** 2
        return _sigmoid(logits)


def _compute_l1_penalties(
    texts: Sample, labels: np.ndarray, n_terms: int, penalty: float, batch_size: int
) -> np.ndarray:
    """Compute each term's per-step L1 penalty, scaled up to compensate for the batches that do not contain the term.

    Chance correlation with the label grows with the square root of a term's count, so the penalty does too. Terms
    that are weak predictors on their own get an extra penalty, or the model would overfit on the many rare words.
    """
    doc_freq = np.zeros(n_terms)
    toxic_freq = np.zeros(n_terms)
    for term_indices, label in zip(texts, labels):
        doc_freq[term_indices] += 1
        toxic_freq[term_indices] += label

    def compute_class_llr(observed: np.ndarray, class_prior: float) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 1) / (doc_freq * class_prior))

    llr = compute_class_llr(toxic_freq, labels.mean()) + compute_class_llr(
        doc_freq - toxic_freq, 1 - labels.mean()
    )
    penalties = penalty * np.sqrt(doc_freq) + np.where(
        llr > _CHANCE_EVIDENCE, 0, _CHANCE_PENALTY
    )
    return penalties / len(labels) / (1 - (1 - batch_size / len(labels)) ** doc_freq)


def _compute_gradient(
    params: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray,
    map_fn: Callable = map,
) -> np.ndarray:
    """Compute the gradient of a batch's mean log loss, where text `rows[i]` contains term `columns[i]` of `params`."""

    def sum_per_text(term_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, term_values.astype(float).take(columns), len(labels))

    def sum_per_term(text_values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, text_values.take(rows), len(params))

    adjusted_weights = params[:, 0] - 0.5 * np.einsum(
        "ij,ij->i", params[:, 1:], params[:, 1:]
    )
    sums = np.array(list(map_fn(sum_per_text, (adjusted_weights, *params.T[1:]))))
    errors = (
        _sigmoid(params[-1, 0] + sums[0] + 0.5 * (sums[1:] ** 2).sum(axis=0)) - labels
    ) / len(labels)
    gradient = np.empty_like(params)
    for column, term_sums in enumerate(
        map_fn(sum_per_term, (errors, *(errors * sums[1:])))
    ):
        gradient[:, column] = term_sums
        if column:
            gradient[:, column] -= gradient[:, 0] * params[:, column]
    gradient[-1, 0] = errors.sum()
    return gradient


def _train(
    vocabulary: np.ndarray,
    texts: Sample,
    labels: np.ndarray,
    rank: int,
    n_steps: int,
    penalty: float,
    dropout: float,
) -> FactorizationMachine:
    """Minimize the log loss with mini-batch Adam. An L1 penalty keeps unneeded weights and factors at zero.

    Each step drops a fraction `dropout` of every text's terms (Wager et al., NIPS 2013). Otherwise insults that
    usually co-occur would split one weight between them, and a short text with only a few of them would be missed.
    All-zero factors have no gradient, so the first third of the steps is a warm-up: dropout is off while the penalty
    ramps up. Updates are sparse, touching only the batch's terms, so a step's cost barely depends on vocabulary size.
    Threads parallelize each step over columns and terms and prefetch the next batch. No sum is split across threads,
    so results are bitwise identical for any thread count.
    """
    rng = np.random.default_rng(0)
    batch_size = min(256, len(labels))
    learning_rate = 0.1
    # Column 0 holds the weights and the others the factors. The last row is the bias term, present in every text.
    params = rng.normal(0, 0.02, (len(vocabulary) + 1, rank + 1)).astype(np.float32)
    params[:, 0] = params[-1] = 0
    params[-1, 0] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    penalties = _compute_l1_penalties(
        texts, labels, len(vocabulary), penalty, batch_size
    )
    penalties = np.append(penalties, 0)[:, None].astype(np.float32)
    means = np.zeros_like(params)
    variances = np.zeros_like(params)
    update_counts = np.zeros((len(params), 1), np.float32)
    local_indices = np.zeros(len(params), np.intp)

    def sample_batch(step: int) -> tuple[np.ndarray, ...]:
        batch = rng.choice(len(labels), batch_size, replace=False)
        columns = np.frombuffer(
            b"".join([texts[row] for row in batch]), np.int32
        ).astype(np.intp)
        rows = np.repeat(np.arange(batch_size), [len(texts[row]) for row in batch])
        active_terms = np.zeros(len(params), bool)
        active_terms[columns] = active_terms[-1] = True
        active_terms = np.flatnonzero(active_terms)
        local_indices[active_terms] = np.arange(len(active_terms))
        if 3 * step >= n_steps:
            retained = np.flatnonzero(rng.random(len(columns), np.float32) >= dropout)
            rows, columns = rows[retained], columns[retained]
        return labels[batch], active_terms, rows, local_indices[columns]

    def update_params(
        step: int,
        active_terms: np.ndarray,
        active_params: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        mean, variance, n_updates = (
            values.take(active_terms, axis=0)
            for values in (means, variances, update_counts)
        )
        mean += 0.1 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        n_updates += 1
        step_size = (
            learning_rate
            * min(1, 2 - 2 * step / n_steps)
            / (np.sqrt(variance / (1 - 0.99**n_updates)) + 1e-4)
        )
        step_size[:, 1:] *= 0.1
        active_params -= step_size * mean
        shrinkage = (
            step_size
            * penalties.take(active_terms, axis=0)
            * min(1, 3 * step / n_steps)
        )
        params[active_terms] = np.sign(active_params) * np.maximum(
            np.abs(active_params) - shrinkage, 0
        )
        means[active_terms], variances[active_terms], update_counts[active_terms] = (
            mean,
            variance,
            n_updates,
        )

    with ThreadPoolExecutor(_FIT_THREADS) as pool:
        next_batch = pool.submit(sample_batch, 1)
        for step in range(1, n_steps + 1):
            batch_labels, active_terms, rows, columns = next_batch.result()
            next_batch = pool.submit(sample_batch, step + 1)
            n_shards = min(_FIT_THREADS, 1 + len(active_terms) // _TERMS_PER_THREAD)
            map_fn, active_params = pool.map if n_shards > 1 else map, params.take(
                active_terms, axis=0
            )
            gradient = _compute_gradient(
                active_params, rows, columns, batch_labels, map_fn
            )
            list(
                map_fn(
                    update_params,
                    repeat(step),
                    *(
                        np.array_split(values, n_shards)
                        for values in (active_terms, active_params, gradient)
                    ),
                )
            )
    nonzero_terms, params = np.flatnonzero(params[:-1].any(axis=1)), params.astype(
        float
    )
    return FactorizationMachine(
        vocabulary[nonzero_terms],
        params[-1, 0],
        params[nonzero_terms, 0],
        params[nonzero_terms, 1:],
    )


def _limit_sample_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep whole documents in key-hash order, skipping any that would exceed `max_bytes` at four bytes per term."""
    term_budget, excluded_hashes = max_bytes // 4, []
    for key_hash, n_terms in sorted(
        sample_df.select(xxhash64("key"), size("terms")).collect()
    ):
        if n_terms <= term_budget:
            term_budget -= n_terms
        else:
            excluded_hashes.append((key_hash,))
    if not excluded_hashes:
        return sample_df
    excluded_df = broadcast(
        create_local_dataframe(sample_df.sparkSession, excluded_hashes, "turn long")
    )
    return sample_df.join(excluded_df, xxhash64("key") == col("turn"), "left_anti")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 30_000,
    max_bytes: int = 96 << 20,
    rank: int = 4,
    n_steps: int = 1200,
    penalty: float = 0.05,
    dropout: float = 0.4,
    key: str = "doc_id",
    text: str = "text",
) -> FactorizationMachine:
    """Fit a toxicity model on the full texts of at most `max_rows` documents selected by `sample_training_docs`.

    Training needs four bytes per distinct term per text, so the sample is also capped at `max_bytes`. Long texts
    reduce the number of documents and are never truncated. Every term found in at least two documents is a feature,
    and the model keeps those that the L1 penalty does not zero out. With no labelled rows, every text scores just
    under 0.5; with a single class, scores are close to that class. Training runs in a single task on the capped
    sample, and only the model is returned to the driver.
    """
    if not 0 <= dropout < 1:
        raise ValueError("dropout is a share below 1")
    ship_package(docs.sparkSession)
    with steps(docs.sparkSession, "toxicity") as materialize_step:
        sample_df = sample_training_docs(docs, labels, label, max_rows, key, text)
        sample_df = materialize_step(
            sample_df.select(
                "key", "label", array_distinct(hash_terms("text")).alias("terms")
            )
        )
        sample_df = _limit_sample_bytes(sample_df, max_bytes)
        n_rows, n_toxic = sample_df.agg(count("*"), F.sum("label")).first()
        if not n_rows or n_toxic in (0, n_rows):
            bias = np.log(((n_toxic or 0) + 0.5) / (n_rows - (n_toxic or 0) + 0.501))
            return FactorizationMachine(
                np.empty(0, np.int64), bias, np.empty(0), np.empty((0, rank))
            )
        term_counts_df = (
            sample_df.select(explode("terms").alias("term")).groupBy("term").count()
        )
        vocabulary = np.sort(
            term_counts_df.filter("count > 1")
            .select("term")
            .toArrow()["term"]
            .to_numpy()
        )

        def encode_terms(terms: pa.Array) -> pa.Array:
            encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
            for chunk in iter_bounded_slices(
                lengths_to_offsets(terms.value_lengths().to_numpy()), _TERMS_PER_CHUNK
            ):
                rows, term_indices = _lookup_terms(vocabulary, terms[chunk])
                offsets = lengths_to_offsets(
                    np.bincount(rows, minlength=chunk.stop - chunk.start)
                )
                encoded_chunks.append(
                    pa.ListArray.from_arrays(
                        offsets.astype(np.int32), term_indices.astype(np.int32)
                    )
                )
            # The worker is reused and would otherwise retain the memory allocated for the vocabulary's hash table.
            pa.default_memory_pool().release_unused()
            return pa.concat_arrays(encoded_chunks)

        def train_model(rows: pa.Table) -> FactorizationMachine:
            # Use zero-copy views of the input batches; sorting or concatenating them would duplicate the sample.
            texts = [term_indices.values.to_numpy() for term_indices in rows["places"]]
            order = pc.sort_indices(rows["key"]).to_numpy()
            sorted_labels = rows["label"].to_numpy()[order]
            return _train(
                vocabulary,
                [texts[row] for row in order],
                sorted_labels,
                rank,
                n_steps,
                penalty,
                dropout,
            )

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = train_model(pa.Table.from_batches(batches))
            release_memory()
            yield pa.record_batch(
                {name: [np.ravel(values)] for name, values in vars(model).items()}
            )

        encoded_df = materialize_step(
            sample_df.select(
                "key",
                "label",
                arrow_udf(encode_terms, "array<int>")("terms").alias("places"),
            )
        )
        fitted_params = (
            encoded_df.coalesce(1)
            .mapInArrow(fit_partition, _PARAMETERS_SCHEMA)
            .toArrow()
        )
    terms, (bias,), weights, factors = (
        column[0].values.to_numpy().copy() for column in fitted_params.columns
    )
    return FactorizationMachine(terms, bias, weights, factors.reshape(len(terms), rank))


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    score: str = "score",
    text: str = "text",
) -> DataFrame:
    """Add or replace the `score` column with a toxicity probability from 0 to 1, in one pass without a shuffle.

    The score depends only on the text, so identical texts get identical scores. Null and empty texts get the model's
    base rate, and long texts are not truncated. All rows are preserved, and an empty input gives an empty result.
    """
    ship_package(docs.sparkSession)

    def predict_probabilities(terms: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(
            lengths_to_offsets(terms.value_lengths().to_numpy()), _TERMS_PER_CHUNK
        )
        return pa.array(
            np.concatenate(
                [np.empty(0), *(model.probabilities(terms[chunk]) for chunk in chunks)]
            )
        )

    terms = _prefilter_terms(hash_terms(text), model.vocabulary)
    return docs.withColumn(
        score, arrow_udf(predict_probabilities, "double").asNondeterministic()(terms)
    )
