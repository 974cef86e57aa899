"""Quality scoring with a sparse rule ensemble (Friedman and Popescu, Annals of Applied Statistics, 2008).

Shallow boosted trees generate candidate rules: each path from a root is a conjunction of thresholds on text
statistics. A lasso logistic regression selects a few of them, which are compiled into a single Spark expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from gridflow.llm.batches import with_derived_columns
from gridflow.llm.labels import sample_training_docs
from gridflow.llm.text_statistics import STATISTICS, text_statistics

N_BINS = 64
FEATURES_PER_SPLIT = 6


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of statistic names to NumPy arrays, or on a Spark struct column."""
        return (
            features[self.statistic] > self.threshold
            if self.above
            else features[self.statistic] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model in which the log odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, statistics: Column) -> Column:
        """Return the score as a native column expression over a struct of statistics."""
        terms = [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, n_trees: int, depth: int
) -> list[Rule]:
    """Return the decision paths of boosted trees, sampling half the rows per tree and a feature subset per split."""
    rng = np.random.default_rng(0)
    logits = np.zeros(len(labels))
    bin_edges = {
        name: np.unique(np.quantile(column, np.linspace(0, 1, N_BINS + 1)))
        for name, column in features.items()
    }
    bins = {
        name: np.searchsorted(bin_edges[name], column)
        for name, column in features.items()
    }

    def find_best_split(
        rows: np.ndarray, residuals: np.ndarray
    ) -> tuple[float, str, float]:
        candidates = [(0.0, "", 0.0)]
        for name in rng.choice(STATISTICS, FEATURES_PER_SPLIT, replace=False).tolist():
            counts = np.bincount(
                bins[name][rows], minlength=len(bin_edges[name])
            ).cumsum()
            sums = np.bincount(
                bins[name][rows], residuals[rows], len(bin_edges[name])
            ).cumsum()
            gains = sums**2 / (counts + 1) + (sums[-1] - sums) ** 2 / (
                len(rows) - counts + 1
            )
            gains = np.where(
                (counts > 0) & (counts < len(rows)),
                gains - sums[-1] ** 2 / (len(rows) + 1),
                0,
            )
            if (gain := gains.max()) > 0:
                # Place the threshold midway between the two sides to maximize the margin for unseen texts.
                is_left = bins[name][rows] <= gains.argmax()
                candidates.append(
                    (
                        gain,
                        name,
                        (
                            features[name][rows][is_left].max()
                            + features[name][rows][~is_left].min()
                        )
                        / 2,
                    )
                )
        return max(candidates)

    def grow_tree(
        path: Rule, rows: np.ndarray, residuals: np.ndarray
    ) -> Iterator[Rule]:
        gain, name, threshold = (
            find_best_split(rows, residuals) if len(path) < depth else (0.0, "", 0.0)
        )
        if gain <= 0:
            logits[_evaluate_rule(path, features) if path else slice(None)] += (
                2 * residuals[rows].mean()
            )
            return
        for above in (False, True):
            condition = Condition(name, above, float(threshold))
            yield tuple(sorted((*path, condition)))
            yield from grow_tree(
                (*path, condition), rows[condition.holds(features)[rows]], residuals
            )

    rules: dict[Rule, None] = {}
    for _ in range(n_trees):
        subsample = rng.choice(len(labels), (len(labels) + 1) // 2, replace=False)
        rules |= dict.fromkeys(grow_tree((), subsample, labels - _sigmoid(logits)))
    return list(rules)


def _fit_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the log loss plus `penalty` times the L1 norm of the weights.

    Uses coordinate descent on quadratic approximations. Rows that match the same set of rules are aggregated first.
    """
    packed, inverse = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_inverse=True
    )
    counts = np.bincount(inverse.ravel())
    positives = np.bincount(inverse.ravel(), labels)
    design_matrix = np.column_stack(
        [
            np.ones(len(packed), np.uint8),
            np.unpackbits(packed, axis=1)[:, : rule_matrix.shape[1]],
        ]
    )
    nonzero_rows = [np.flatnonzero(column) for column in design_matrix.T]
    weights = np.zeros(len(nonzero_rows))
    logits = np.zeros(len(packed))
    for iteration in range(150):
        # Iterate over the active set, revisiting zero-weight rules only periodically.
        for column in (
            range(len(nonzero_rows))
            if iteration % 15 == 0
            else {0, *np.flatnonzero(weights).tolist()}
        ):
            rows = nonzero_rows[column]
            weight = weights[column]
            probs = _sigmoid(logits[rows])
            curvature = counts[rows] @ (probs * (1 - probs)) + 0.1
            target = weight + (positives[rows].sum() - counts[rows] @ probs) / curvature
            soft_thresholded = np.sign(target) * max(
                abs(target) - (penalty if column else 0) / curvature, 0
            )
            delta = np.clip(soft_thresholded - weight, -1, 1)
            weights[column] += delta
            logits[rows] += delta
    return float(weights[0]), weights[1:]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 30_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on the text statistics of up to `max_rows` full documents from `sample_training_docs`.

    With no labeled rows, every text scores 0.5. With only one class, every text scores close to that class.
    """
    sample = sample_training_docs(docs, labels, label, max_rows, key, text)
    stats_df = sample.select(
        "key", "label", text_statistics(docs.sparkSession, "text").alias("statistics")
    )
    table = stats_df.select("key", "label", "statistics.*").toArrow().sort_by("key")
    features = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy()
    rules = (
        _generate_candidate_rules(features, targets, n_trees, depth)
        if len(set(targets)) == 2
        else []
    )
    if not rules:
        return RuleEnsemble(
            float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5))), {}
        )
    intercept, weights = _fit_lasso(
        np.column_stack([_evaluate_rule(rule, features) for rule in rules]),
        targets,
        penalty,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, score: str = "score", text: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with a quality score from 0 to 1, in a single pass with no shuffle.

    The score depends only on the text, which is never truncated. A null text is scored as an empty one, whose
    statistics are all 0. All rows are preserved, identical texts get the same score, and empty input returns no rows.
    """
    return with_derived_columns(
        docs,
        text_statistics(docs.sparkSession, text),
        lambda stats: {score: model.compile(stats)},
    )
