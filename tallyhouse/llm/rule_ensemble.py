"""Sparse rule ensembles (Friedman and Popescu, 2008) that score rows with a single Spark expression.

Candidate rules come from shallow boosted trees: the path to each node is a conjunction of thresholds.
L1-regularized logistic regression then assigns them sparse weights. Fitting expects a bounded sample.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHRINKAGE = 0.3
_MIN_LEAF_ROWS = 2
_MAX_LASSO_STEPS = 3000


class Condition(NamedTuple):
    """A threshold predicate (`>` or `<=`) on a single statistic."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """Return the predicted probability from columns named after the statistics. Nulls never match a condition."""
        terms = [
            F.when(
                reduce(and_, (cond.holds(F.col(cond.statistic)) for cond in rule)),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.05,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels between 0 and 1.

    Empty input gives a constant score of 0.5, and a single distinct label gives no rules. The L1 strength
    is `penalty` divided by the square root of the row count, matching how noise in a rule's gradient decays.
    """
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    candidates = sorted(
        _iter_boosted_tree_paths(features, labels, prior, num_trees, max_depth),
        key=lambda node: -len(node[0]),
    )
    unique_rules = {
        np.packbits(mask).tobytes(): (rule, mask) for rule, mask in candidates
    }
    if not unique_rules:
        return RuleEnsemble(prior, {})
    rules, masks = zip(*unique_rules.values())
    intercept, weights = _fit_lasso_logistic(
        np.column_stack(masks), labels, penalty / np.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )


def _iter_boosted_tree_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Boost trees, each on a seeded random half of the features, and yield every node's path and row mask."""
    rng = np.random.default_rng(0)
    names = sorted(features)
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = _logistic(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_orders = {
            name: sort_orders[name]
            for name in rng.permutation(names)[: len(names) // 2 + 1].tolist()
        }
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            split = (
                _find_best_split(features, sampled_orders, mask, residuals)
                if len(path) < max_depth
                else None
            )
            if split is None:
                log_odds[mask] += (
                    _SHRINKAGE * residuals[mask].sum() / (hessians[mask].sum() + 1)
                )
                continue
            for branch in (split, split._replace(is_above=False)):
                nodes.append(
                    ((*path, branch), mask & branch.holds(features[branch.statistic]))
                )
                yield nodes[-1]


def _find_best_split(
    features: Mapping[str, np.ndarray],
    sort_orders: Mapping[str, np.ndarray],
    mask: np.ndarray,
    residuals: np.ndarray,
) -> Condition | None:
    """Return the midpoint split that most reduces the squared residuals of the rows in `mask`, if any."""
    best_split, best_gain = None, 1e-9
    for name, order in sort_orders.items():
        order = order[mask[order]]
        values = features[name][order]
        left_counts = np.arange(1, len(order))
        right_counts = len(order) - left_counts
        gains = np.cumsum(residuals[order] - residuals[order].mean())[:-1] ** 2 * (
            1 / left_counts + 1 / right_counts
        )
        gains *= (values[1:] > values[:-1]) & (
            np.minimum(left_counts, right_counts) >= _MIN_LEAF_ROWS
        )
        if gains.max(initial=0) > best_gain:
            idx = gains.argmax()
            best_split = Condition(name, True, float(values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by accelerated proximal gradient descent on the distinct rows."""
    _, unique_idx, inverse = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_weights = np.bincount(inverse) / len(labels)
    weighted_labels = np.bincount(inverse, labels) / len(labels)
    means = rule_matrix.mean(axis=0)
    design = np.column_stack(
        [np.ones(len(unique_idx)), rule_matrix[unique_idx] - means]
    )
    step_size = 4 / np.linalg.eigvalsh((design.T * row_weights) @ design)[-1]
    soft_threshold = step_size * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_MAX_LASSO_STEPS):
        updated = lookahead - step_size * (
            (row_weights * _logistic(design @ lookahead) - weighted_labels) @ design
        )
        weights, prev_weights = (
            np.sign(updated) * np.maximum(np.abs(updated) - soft_threshold, 0),
            weights,
        )
        if np.abs(weights - lookahead).max() < 1e-3 * step_size * penalty:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced binary tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
