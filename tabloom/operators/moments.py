"""Gram matrices: the sufficient statistics for least squares, covariance and principal component analysis."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.sql_text import quoted
from tabloom.session import collect_bounded

MAX_GROUPS = 65_536
MAX_SWEEPS = 100_000


def compute_gram_matrices(
    df: DataFrame,
    terms: Sequence[str],
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> dict[tuple, np.ndarray]:
    """Compute the weighted Gram matrix of the constant ``1`` and the non-null SQL ``terms`` for each group.

    Entry (0, 0) is the total weight and the rest of row 0 holds the weighted sums. Empty groups are omitted.
    """
    size = len(terms) + 1
    upper_indices = np.triu_indices(size)
    terms_df = df.selectExpr(
        *map(quoted, group_cols),
        f"double({quoted(weight_col) if weight_col else 1}) AS _w",
        *(f"double({term}) AS _t{index}" for index, term in enumerate(["1", *terms])),
    )
    sums_sql = ", ".join(f"sum(_w * _t{i} * _t{j})" for i, j in zip(*upper_indices))
    matrices = {}
    for *key, entries in collect_bounded(
        terms_df.groupBy(*group_cols).agg(expr(f"array({sums_sql})")),
        MAX_GROUPS,
        "groups to fit",
    ):
        if entries[0]:
            matrix = np.zeros((size, size))
            matrix[upper_indices] = matrix.T[upper_indices] = [
                entry or 0.0 for entry in entries
            ]
            matrices[tuple(key)] = matrix
    return matrices


def centre_gram_matrix(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the means of the terms and their scatter matrix (centred sums of products)."""
    means = gram[0, 1:] / gram[0, 0]
    return means, gram[1:, 1:] - gram[0, 0] * np.outer(means, means)


def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a ridge regression of the last term on the others. Return the unpenalised intercept, then the weights."""
    means, scatter = centre_gram_matrix(gram)
    weights = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(means) - 1), scatter[:-1, -1]
    )
    return np.concatenate([[means[-1] - means[:-1] @ weights], weights])


def solve_lasso(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Like ``solve_ridge``, but minimise half the mean squared error plus an L1 penalty by coordinate descent."""
    means, scatter = centre_gram_matrix(gram)
    covariance = scatter / gram[0, 0]
    weights = np.zeros(len(means) - 1)
    # Skip constant columns, whose computed variance is only rounding error.
    non_constant_indices = np.flatnonzero(
        np.diag(covariance)[:-1] > 1e-13 * means[:-1] ** 2
    )
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in non_constant_indices:
            residual_cov = (
                covariance[j, -1]
                - covariance[j, :-1] @ weights
                + covariance[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - penalty, 0)
                / covariance[j, j]
            )
        if (weights - previous_weights) ** 2 @ np.diag(covariance)[:-1] <= 1e-26 * gram[
            -1, -1
        ] / gram[0, 0]:
            return np.concatenate([[means[-1] - means[:-1] @ weights], weights])
    raise RuntimeError(f"the lasso did not converge in {MAX_SWEEPS:,} sweeps")
