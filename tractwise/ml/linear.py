"""Ordinary least squares in a single pass over the data.

A full set of one-hot indicators is collinear with the intercept. MLlib then falls back to an
iterative solver and returns one of many solutions; this module returns the minimum-norm solution,
up to rounding error.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tractwise.functions.sql import literal
from tractwise.ml.passes import Passes
from tractwise.ml.scatter import Scatter, pool_scatters, scatter_by_fold
from tractwise.ml.slots import PREDICTION, compact_slots_sql
from tractwise.ml.stage import Stage, param
from tractwise.operators.columns import with_expressions

# Eigenvalues of the slots' correlation matrix below this fraction of the largest count as zero.
RANK_TOLERANCE = 1e-12


class LinearModel(Stage, Model):
    """Predicts a weighted sum of the slots plus an intercept."""

    weights = param("weights", "one weight per slot")
    intercept = param(
        "intercept", "the constant term; None for a model that saw no rows"
    )

    def mean_prediction(self, scatter: Scatter) -> float:
        """Return the mean prediction for the rows that ``scatter`` summarises."""
        return float(scatter.mean[:-1] @ self["weights"] + self["intercept"])

    def mean_squared_error(self, scatter: Scatter) -> float:
        """Compute the MSE on the rows that ``scatter`` summarises, without rescanning them."""
        weights = np.array(self["weights"])
        residual_weights = np.append(weights[scatter.others], -1.0)
        biases = scatter.means @ residual_weights + self["intercept"]
        if scatter.grouped:
            biases += weights[scatter.grouped]
        within_group_sse = max(
            residual_weights @ scatter.within @ residual_weights, 0.0
        )
        return float((within_group_sse + scatter.counts @ biases**2) / scatter.n)

    def _transform(self, df: DataFrame) -> DataFrame:
        (values, codes), weights = compact_slots_sql(df), self["weights"]
        slopes = weights[: len(weights) - sum(map(len, codes.values()))]
        terms = [
            f"{values}[{slot}] * {literal(weight)}"
            for slot, weight in enumerate(slopes)
        ]
        for code, slot_range in codes.items():
            # Use a single literal, since an array expression would add a plan node per weight.
            weights_literal = literal(
                ",".join(repr(weights[slot]) for slot in slot_range)
            )
            terms.append(
                f"CAST(split({weights_literal}, ',') AS ARRAY<DOUBLE>)[{code}]"
            )
        return with_expressions(
            df, {PREDICTION: _balanced_sum_sql([literal(self["intercept"]), *terms])}
        )


class LeastSquares(Stage, Estimator):
    """Regresses ``label`` on ``slots`` with an intercept and no regularisation."""

    def _fit(self, df: DataFrame) -> LinearModel:
        scatters = scatter_by_fold(Passes.over(df))
        return solve_least_squares(pool_scatters(scatters.values()))


def solve_least_squares(
    scatter: Scatter, slot_indices: Sequence[int] | None = None
) -> LinearModel:
    """Fit the minimum-norm least-squares model. Slots not in ``slot_indices`` get zero weight."""
    weights = np.zeros(len(scatter.mean) - 1)
    is_usable = scatter.squares[:-1] > 0
    if slot_indices is not None:
        is_usable &= np.isin(np.arange(len(weights)), slot_indices)
    covariates = np.flatnonzero(is_usable[scatter.others])
    groups = np.flatnonzero(is_usable[list(scatter.grouped)])

    # A group with an indicator gets its own intercept, so only its within-group scatter informs
    # the other slots' weights. Groups without an indicator are pooled into the reference level.
    reference_groups = np.setdiff1d(np.flatnonzero(scatter.counts), groups)
    baseline, within = scatter.pool(
        reference_groups if len(reference_groups) else groups[:1]
    )
    offsets = scatter.means[groups] - baseline

    # Determine rank from the correlation matrix so a rare indicator is not mistaken for noise.
    norms = np.sqrt(scatter.squares[scatter.others[covariates]])
    correlations = within[np.ix_(covariates, covariates)] / np.outer(norms, norms)
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=1)
    directions = eigenvectors / norms[:, None]
    basis = directions[:, is_nonzero]
    null_space = directions[:, ~is_nonzero]
    slopes = basis @ (basis.T @ within[covariates, -1] / eigenvalues[is_nonzero])
    solution = np.append(slopes, offsets[:, -1] - offsets[:, covariates] @ slopes)

    null_space = np.vstack([null_space, -offsets[:, covariates] @ null_space])
    if not len(reference_groups):
        null_space = np.column_stack(
            [null_space, np.arange(len(solution)) >= len(covariates)]
        )
    null_space = np.linalg.qr(null_space).Q
    active_slots = np.append(scatter.others[covariates], scatter.grouped.start + groups)
    weights[active_slots] = solution - null_space @ (null_space.T @ solution)
    intercept = scatter.mean[-1] - scatter.mean[:-1] @ weights
    return LinearModel(weights=weights.tolist(), intercept=float(intercept))


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so the expression stays shallow with many slots."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])} + {_balanced_sum_sql(terms[middle:])})"
    )
