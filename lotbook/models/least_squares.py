"""Distributed non-negative least squares over sparse rows.

Spark ML's regressions cannot bound their coefficients. Here the tasks reduce their rows to
normal equations, Spark sums those, and only that small system is solved locally. Large feature
sets are fitted by block coordinate descent, so the system's size is bounded regardless of the data.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_FEATURES = 512
_TOLERANCE = 1e-10


def fit_non_negative(
    df: DataFrame,
    n_features: int,
    reweightings: int = 0,
    block_features: int = BLOCK_FEATURES,
) -> np.ndarray:
    """Return the non-negative coefficients that minimize the squared error.

    Args:
        df: ``target`` (double) with the arrays ``feature`` (distinct zero-based indices) and
            ``value`` (double). It is read once per pass, so it should be staged.
        n_features: The number of coefficients.
        reweightings: The number of refits that weight each row by its inverse absolute residual
            (IRLS). They move the fit towards least absolute error, which is robust to outliers.
        block_features: How many coefficients are solved for at once.
    """
    blocks = [
        slice(start, min(start + block_features, n_features))
        for start in range(0, n_features, block_features)
    ]
    coefficients = np.zeros(n_features)
    prev_fit = None
    for _ in range(reweightings + 1):
        total_gain = 0.0
        while True:
            gain = 0.0
            for block in blocks:
                gram, neg_gradient = _normal_equations(
                    df, coefficients, block, prev_fit
                )
                solution = solve_non_negative(
                    gram, neg_gradient + gram @ coefficients[block]
                )
                delta = solution - coefficients[block]
                gain += 2 * delta @ neg_gradient - delta @ gram @ delta
                coefficients[block] = solution
            total_gain += gain
            if len(blocks) <= 1 or gain <= _TOLERANCE * total_gain:
                break
        prev_fit = coefficients.copy()
    return coefficients


def _normal_equations(
    df: DataFrame, coefficients: np.ndarray, block: slice, prev_fit: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's Gram matrix and the products of its features with the current residuals."""
    width = block.stop - block.start

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width + 1))
        for batch in batches:
            target = batch["target"].to_numpy()
            row = batch["feature"].value_parent_indices().to_numpy()
            feature, value = (
                batch[name].flatten().to_numpy() for name in ("feature", "value")
            )
            fits = [fit for fit in (coefficients, prev_fit) if fit is not None]
            errors = [
                target - np.bincount(row, value * fit[feature], len(target))
                for fit in fits
            ]
            weight = 1.0 if prev_fit is None else 1 / np.maximum(np.abs(errors[1]), 1.0)
            in_block = (feature >= block.start) & (feature < block.stop)
            dense = np.zeros((len(target), width + 1))
            dense[row[in_block], feature[in_block] - block.start] = value[in_block]
            dense[:, width] = errors[0]
            sums += (dense[:, :width].T * weight) @ dense
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "part": sums.ravel()[cells]})

    examples = df.select("target", "feature", "value")
    partial_sums = examples.mapInArrow(accumulate, "cell long, part double")
    cells, totals = partial_sums.groupBy("cell").sum("part").toArrow().columns
    system = np.zeros((width, width + 1))
    system.flat[cells.to_numpy()] = totals.to_numpy()
    return system[:, :width], system[:, width]


def solve_non_negative(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve normal equations under non-negativity, by Lawson and Hanson's active-set method."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    gram = gram / np.outer(scale, scale)
    rhs = rhs / scale
    solution, best_gain = np.zeros(len(rhs)), 0.0
    while True:
        free = solution > 0
        free[np.argmax(np.where(free, -np.inf, rhs - gram @ solution))] = True
        current = solution
        while True:
            candidate = np.zeros(len(rhs))
            candidate[free] = np.linalg.lstsq(
                gram[np.ix_(free, free)], rhs[free], rcond=None
            )[0]
            infeasible = np.flatnonzero(candidate < 0)
            if not len(infeasible):
                break
            step_sizes = current[infeasible] / (
                current[infeasible] - candidate[infeasible]
            )
            current = np.maximum(current + step_sizes.min() * (candidate - current), 0)
            free[infeasible[step_sizes.argmin()]] = False
        gain = 2 * candidate @ rhs - candidate @ gram @ candidate
        if gain <= best_gain:
            return solution / scale
        solution, best_gain = candidate, gain
