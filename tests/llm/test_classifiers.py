"""Tests for the toxicity and quality classifiers: holdout accuracy, training data selection and edge cases."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridflow.llm import jobs, toxicity
from gridflow.llm.labels import sample_training_docs
from gridflow.llm.quality import fit_quality, score_quality
from gridflow.llm.tables import load_labels
from gridflow.llm.text_statistics import STATISTICS, text_statistics
from gridflow.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity,
    hash_terms,
    score_toxicity,
)
from tests.llm.samples import (
    collect_column,
    make_documents_df,
    make_sample_texts,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int, quality int"
CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels_df(spark, classes):
    """Build a labels DataFrame with the holdout labels flipped, so that leakage into training lowers accuracy."""
    return spark.createDataFrame(
        [
            (doc_id, *[int(y != held_out(doc_id))] * 2)
            for doc_id, y in enumerate(classes)
        ],
        LABEL_SCHEMA,
    )


def compute_holdout_accuracy(scores, classes, threshold) -> float:
    return np.mean(
        [
            (score >= threshold) == y
            for doc_id, (score, y) in enumerate(zip(scores, classes))
            if held_out(doc_id)
        ]
    )


def test_factorization_machine_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic words: each insult is toxic next to only one group, so no single word is predictive.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        f"{generate_text(n, 8)} {('blorp', 'snarg')[a]} {('Zibs', 'Quens')[b]}"
        for n, (a, b) in enumerate(pairs)
    ]
    classes = [a == b for a, b in pairs]
    docs = make_documents_df(spark, texts)
    pairwise_model, linear_model = (
        fit_toxicity(docs, make_labels_df(spark, classes), rank=rank) for rank in (4, 0)
    )
    assert (
        compute_holdout_accuracy(
            collect_column(score_toxicity(docs, pairwise_model), "score"), classes, 0.5
        )
        > 0.97
    )
    assert (
        compute_holdout_accuracy(
            collect_column(score_toxicity(docs, linear_model), "score"), classes, 0.5
        )
        < 0.8
    )


def test_learns_interactions_despite_hundreds_of_more_frequent_terms(spark):
    # The same synthetic words, plus filler terms that appear in every text.
    rng = random.Random(0)
    filler = " ".join(f"{n:03}w" for n in range(100))
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1500)]
    suffixes = [f"{('blorp', 'snarg')[a]} {('Zibs', 'Quens')[b]}" for a, b in pairs]
    docs = make_documents_df(
        spark,
        [
            f"{filler} {generate_text(n, 8)} {suffix}"
            for n, suffix in enumerate(suffixes)
        ],
    )
    classes = [a == b for a, b in pairs]
    model = fit_toxicity(docs, make_labels_df(spark, classes))
    assert (
        compute_holdout_accuracy(
            collect_column(score_toxicity(docs, model), "score"), classes, 0.5
        )
        > 0.97
    )


def test_dropout_generalizes_to_texts_with_fewer_insults(spark):
    # Synthetic insults: every toxic training text contains six, but the unseen toxic texts contain only two.
    insults = [
        "blorp",
        "snarg",
        "quibz",
        "zonkle",
        "wubbish",
        "kraxx",
        "jeevo",
        "yurph",
    ]
    rng = random.Random(0)
    classes = [doc_id % 5 == 1 for doc_id in range(600)]
    texts = [
        " ".join([generate_text(doc_id, 30), *rng.sample(insults, 6 * toxic)])
        for doc_id, toxic in enumerate(classes)
    ]
    unseen = [
        f"{generate_text(1000 + n, 30)} {insults[n]} {insults[n - 1]}" for n in range(8)
    ]
    unseen = make_documents_df(
        spark, [*unseen, *(generate_text(2000 + n, 30) for n in range(50))]
    )
    docs = make_documents_df(spark, texts)
    labels = make_labels_df(spark, classes)
    dropout_model = fit_toxicity(docs, labels)
    baseline_model = fit_toxicity(docs, labels, dropout=0)
    assert [
        score >= 0.5
        for score in collect_column(score_toxicity(unseen, dropout_model), "score")
    ] == [True] * 8 + [False] * 50
    assert (
        min(collect_column(score_toxicity(unseen, baseline_model), "score")[:8]) < 0.5
    )


def test_logit_sums_term_weights_and_pairwise_interactions():
    model = FactorizationMachine(
        np.array([3, 5, 9]),
        -1.0,
        np.array([0.5, 1.0, 2.0]),
        np.array([[1.0], [2.0], [-1.0]]),
    )
    logits = np.array([-1.0, -1 + 0.5 + 1 + 1 * 2, -1 + 3.5 + 2 - 1 - 2])
    assert model.probabilities(
        pa.array([[], [5, 3, 3, 77], [3, 5, 9]])
    ) == pytest.approx(1 / (1 + np.exp(-logits)))


def reference_logit(
    bias: float, weights: np.ndarray, factors: np.ndarray, indices: list[int]
) -> float:
    return (
        bias
        + sum(weights[indices])
        + sum(factors[a] @ factors[b] for a, b in combinations(indices, 2))
    )


def test_toxicity_scores_match_brute_force_over_vocabulary_terms(spark):
    docs = make_documents_df(spark, make_sample_texts())
    rng = np.random.default_rng(0)
    terms = collect_column(docs.withColumn("terms", hash_terms("text")), "terms")
    vocabulary = np.sort(
        rng.choice(
            sorted({term for doc_terms in terms for term in doc_terms}),
            300,
            replace=False,
        )
    )
    model = FactorizationMachine(
        vocabulary, -1.0, rng.normal(0, 0.1, 300), rng.normal(0, 0.05, (300, 3))
    )
    term_indices = [
        np.flatnonzero(np.isin(vocabulary, np.array(doc_terms, np.int64))).tolist()
        for doc_terms in terms
    ]
    expected = [
        1
        / (
            1
            + math.exp(
                -reference_logit(model.bias, model.weights, model.factors, indices)
            )
        )
        for indices in term_indices
    ]
    assert collect_column(score_toxicity(docs, model), "score") == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences_of_log_loss():
    term_indices = [[0, 1, 2], [2], [], [1, 3]]
    labels = np.array([1, 0, 1, 0])
    params = np.random.default_rng(0).normal(0, 0.5, (5, 3))
    params[-1, 1:] = 0

    def log_loss(params: np.ndarray) -> float:
        logits = np.array(
            [
                reference_logit(params[-1, 0], params[:, 0], params[:, 1:], indices)
                for indices in term_indices
            ]
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    deltas = 1e-6 * np.eye(params.size).reshape(-1, *params.shape)
    expected = [
        (log_loss(params + delta) - log_loss(params - delta)) / 2e-6 for delta in deltas
    ]
    rows, columns = np.array(
        [(row, index) for row, indices in enumerate(term_indices) for index in indices]
    ).T
    assert toxicity._compute_gradient(
        params, rows, columns, labels
    ).ravel() == pytest.approx(expected, abs=1e-7)


def test_multithreaded_training_is_bitwise_identical_to_single_threaded(monkeypatch):
    rng, models = np.random.default_rng(0), []
    term_indices = [
        np.flatnonzero(rng.random(400) < 0.1).astype(np.int32) for _ in range(300)
    ]
    labels = np.array([int(7 in indices) for indices in term_indices])
    for terms_per_thread in (50, 10**9):
        monkeypatch.setattr(toxicity, "_TERMS_PER_THREAD", terms_per_thread)
        models.append(
            toxicity._train(np.arange(400), term_indices, labels, 4, 60, 0.05, 0.4)
        )
    multithreaded, single_threaded = models
    assert single_threaded.vocabulary[single_threaded.weights.argmax()] == 7
    assert all(
        np.array_equal(value, vars(single_threaded)[name])
        for name, value in vars(multithreaded).items()
    )


def test_sample_byte_limit_drops_whole_documents(spark):
    sample = spark.range(50).selectExpr(
        "id AS key", "sequence(1, if(id = 7, 5000, 100)) AS terms"
    )
    assert [
        row.n
        for row in toxicity._limit_sample_bytes(sample, 4 * 1050)
        .selectExpr("size(terms) n")
        .collect()
    ] == [100] * 10
    assert toxicity._limit_sample_bytes(sample, 4 * 9900).count() == 50


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_documents_df(spark, ["", "ab ab ab ab\nX1 #.\nX1 #.", None, "ab"])
    empty, mixed, null, short = collect_column(
        docs.withColumn("found", text_statistics(spark, "text")), "found"
    )
    assert empty == null == (0.0,) * len(STATISTICS)
    assert short[:3] == (2, 1, 2)
    byte_class_counts = [2, 2, 2, 0, 0, 0, 2, 2]
    assert mixed == pytest.approx(
        [
            23,
            8,
            23 / 8,
            *(n / 23 for n in byte_class_counts),
            1,
            3 / 8,
            3 / 8,
            1 / 8,
            1 / 3,
        ]
    )


def test_sparse_rules_detect_low_quality_text_and_compile_to_native_expressions(spark):
    # Deliberately corrupted text: all caps, one repeated word, and inserted symbols.
    corruptions = [
        str.upper,
        lambda text: f"{text[:9]} " * 50,
        lambda text: text.replace(" ", "### "),
    ]
    classes = [doc_id % 3 != 0 for doc_id in range(600)]
    texts = [generate_text(doc_id, 30 + doc_id % 90) for doc_id in range(600)]
    docs = make_documents_df(
        spark,
        [
            text if classes[doc_id] else corruptions[doc_id // 3 % 3](text)
            for doc_id, text in enumerate(texts)
        ],
    )
    model = fit_quality(docs, make_labels_df(spark, classes))
    scored_df = score_quality(docs, model)
    assert (
        compute_holdout_accuracy(collect_column(scored_df, "score"), classes, 0.3)
        > 0.98
    )
    assert 0 < len(model.weights) < 30 and " if " in str(model)
    for row in scored_df.withColumn("found", text_statistics(spark, "text")).collect():
        matched_rules = (
            rule
            for rule in model.weights
            if all(
                (row.found[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        )
        assert row.score == pytest.approx(
            1
            / (
                1
                + math.exp(
                    -model.intercept - sum(map(model.weights.get, matched_rules))
                )
            )
        )
    plan = (
        scored_df.filter("score > 0.3")._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "CASE WHEN" in plan
        and "Exchange" not in plan
    )


def test_training_sample_is_bounded_and_excludes_holdout_and_null_labels(spark):
    docs = make_documents_df(
        spark, [*"abcdefghijklmnopqrst", None, "z"], [*range(20), 1, None]
    )
    rows = [
        *((doc_id, 0, 0) for doc_id in range(3, 20)),
        (1, 0, 0),
        (1, 1, 0),
        (2, None, 0),
        (None, 1, 1),
    ]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    expected = [
        (1, 1, ""),
        *(
            (doc_id, 0, chr(97 + doc_id))
            for doc_id in range(3, 20)
            if not held_out(doc_id)
        ),
    ]
    assert (
        sorted(map(tuple, sample_training_docs(docs, labels, "toxic", 100).collect()))
        == expected
    )
    assert sample_training_docs(docs, labels, "toxic", 4).count() == 4


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
@pytest.mark.parametrize("classes", [[], [False] * 25, [True, False] * 12])
def test_classifiers_handle_edge_case_rows_and_few_labels(spark, fit, score, classes):
    texts = make_sample_texts()
    docs = make_documents_df(spark, texts).withColumns(
        {"score": lit("clash"), "label": lit(None), "terms": lit(1)}
    )
    labels = spark.createDataFrame(
        [(doc_id, int(y), int(y)) for doc_id, y in enumerate(classes)], LABEL_SCHEMA
    )
    model = fit(docs, labels)
    scores = collect_column(score(docs, model), "score")
    assert len(scores) == len(texts) and all(0 <= value <= 1 for value in scores)
    assert scores[0] == scores[1] and scores[-2] == scores[texts.index(texts[-2])]
    assert score(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.97)],
)
def test_holdout_accuracy_on_sample_tables(spark, sample_dir, job, label, least):
    rows = (
        job(spark, sample_dir).join(load_labels(spark, sample_dir), "doc_id").collect()
    )
    assert all(row.held_out == held_out(row.doc_id) for row in rows)
    assert (
        np.mean([row.predicted == row[label] for row in rows if row.held_out]) > least
    )
    # Check per-class recall too: the labels are imbalanced, so a majority-class model could pass on accuracy alone.
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == target_class
                    for row in rows
                    if row.held_out and row[label] == target_class
                ]
            )
            >= 0.5
        )
