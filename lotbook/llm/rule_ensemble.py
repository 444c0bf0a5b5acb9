"""Sparse rule ensemble: decision paths of boosted trees, weighted by lasso logistic regression.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles", Annals of Applied Statistics
2(3), 2008. The model is fitted on a bounded sample and compiles to a plain Spark column expression.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

Features = Mapping[str, np.ndarray]

_N_BINS = 64
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3
_NEWTON_STEPS = 30
_MAX_SWEEPS = 50
_TOLERANCE = 1e-6


@dataclass(frozen=True, order=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the condition."""
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"`{self.feature}` {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as a single expression over the feature columns."""
        terms = [
            f"IF({' AND '.join(map(str, rule))}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(_balanced_sum([f"{self.intercept!r}D", *terms]))))


def fit_rule_ensemble(
    features: Features, labels: np.ndarray, n_trees: int, max_depth: int, penalty: float
) -> RuleEnsemble:
    """Fit to 0/1 ``labels``. If either class is missing, the model is just a smoothed base rate."""
    base_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base_logit, {})
    rules = sorted(
        set(_Booster(features, labels, base_logit).paths(n_trees, max_depth))
    )
    design = np.ones((len(rules) + 1, len(labels)), bool)
    for row, rule in enumerate(rules, 1):
        design[row] = np.all([condition.holds(features) for condition in rule], axis=0)
    intercept, *weights = lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize mean log loss with an L1 ``penalty`` on all weights except the intercept.

    ``design`` has one 0/1 row per weight; the first is all ones for the intercept. Each Newton step
    solves a quadratic approximation by coordinate descent and is halved until the objective drops.
    """
    blocks = np.array_split(np.arange(len(labels)), len(labels) // 4096 + 1)
    penalties = np.append(0, np.full(len(design) - 1, penalty))

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([weights @ design[:, block] for block in blocks])

    def objective(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(len(design))
    loss = objective(weights)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(compute_logits(weights))
        gradient = np.zeros(len(design))
        hessian = np.eye(len(design)) * _TOLERANCE
        for block in blocks:
            gradient += design[:, block] @ (probs - labels)[block] / len(labels)
            scaled = (
                design[:, block] * np.sqrt(probs * (1 - probs) / len(labels))[block]
            )
            hessian += scaled @ scaled.T
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        while (new_loss := objective(weights + step)) > loss and np.abs(
            step
        ).max() > _TOLERANCE:
            step /= 2
        weights, improvement, loss = weights + step, loss - new_loss, new_loss
        if improvement < _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent with soft thresholding on the quadratic model around ``weights``."""
    weights = weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, keeping the nesting depth logarithmic."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def _find_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return split thresholds near the quantiles, each midway between adjacent observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.linspace(0, 1, _N_BINS), method="lower")
    lower_idx = np.unique(
        np.searchsorted(distinct, quantiles[quantiles < distinct[-1]])
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


class _Booster:
    """Gradient-boosted trees on binned features, used only to generate candidate rules."""

    def __init__(self, features: Features, labels: np.ndarray, base_logit: float):
        self.labels = labels
        self.odds = np.full(len(labels), base_logit)
        self.thresholds = {
            name: _find_split_thresholds(values) for name, values in features.items()
        }
        self.bins = {
            name: np.searchsorted(edges, features[name])
            for name, edges in self.thresholds.items()
        }

    def paths(self, n_trees: int, max_depth: int) -> Iterator[Rule]:
        """Yield the path to every non-root node. Each tree uses a random half of the features."""
        rng = np.random.default_rng(0)
        names = sorted(self.bins)
        for _ in range(n_trees):
            feature_names = rng.choice(
                names, (len(names) + 1) // 2, replace=False
            ).tolist()
            yield from self._grow(
                (), np.arange(len(self.labels)), feature_names, max_depth
            )

    def _grow(
        self, path: Rule, rows: np.ndarray, feature_names: list[str], depth: int
    ) -> Iterator[Rule]:
        probs = _sigmoid(self.odds[rows])
        residual = self.labels[rows] - probs
        hessian = probs * (1 - probs)
        splits = [
            self._best_split(name, rows, residual, hessian)
            for name in feature_names
            if depth
        ]
        gain, name, split_bin = max(splits, default=(0, "", 0))
        if gain <= 0:
            self.odds[rows] += _LEARNING_RATE * residual.sum() / (hessian.sum() + 1)
            return
        for above in (False, True):
            inherited = [
                cond for cond in path if (cond.feature, cond.above) != (name, above)
            ]
            condition = Condition(name, above, float(self.thresholds[name][split_bin]))
            rule = tuple(sorted([*inherited, condition]))
            yield rule
            child_rows = rows[(self.bins[name][rows] > split_bin) == above]
            yield from self._grow(rule, child_rows, feature_names, depth - 1)

    def _best_split(
        self, name: str, rows: np.ndarray, residual: np.ndarray, hessian: np.ndarray
    ) -> tuple[float, str, int]:
        """Return the second-order gain, feature name and bin index of a feature's best split."""
        bins = self.bins[name][rows]
        left = np.cumsum(
            [np.bincount(bins, w) for w in (None, residual, hessian)], axis=1
        )
        total = left[:, -1:]
        right = total - left
        left_score, right_score, parent_score = (
            s[1] ** 2 / (s[2] + 1) for s in (left, right, total)
        )
        is_valid = np.minimum(left[0], right[0]) >= _MIN_LEAF_ROWS
        gains = np.where(is_valid, left_score + right_score - parent_score, 0)
        return gains.max(), name, gains.argmax()
