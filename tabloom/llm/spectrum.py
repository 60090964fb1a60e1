"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Each update follows Bunch, Nielsen and Sorensen (1978): directions unaffected by the update are deflated, and the
remaining eigenvalues are the roots of a secular equation. Eigenvectors are recomputed from those roots following Gu
and Eisenstat (1994), which preserves orthogonality even for tightly clustered roots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps
MAX_ITERATIONS = 200


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(weights / (poles - x)) = 0 for the root after each pole.

    Returns the roots and the matrix of pole-minus-root differences. Each root is computed as an offset from its
    nearest pole to avoid catastrophic cancellation in those differences.
    """
    indices = np.arange(len(poles))
    width = np.append(np.diff(poles), 2 * weights.sum())
    nearer_right = (
        1 + (weights / (poles - poles[:, None] - width[:, None] / 2)).sum(axis=1) < 0
    )
    nearer_right[-1] = False
    origin = poles[indices + nearer_right]
    left = -width * nearer_right
    right = left + width
    shifted_poles = poles - origin[:, None]
    left_mask = indices <= indices[:, None]
    low, high, offset = left, right, left + width / 2
    for _ in range(MAX_ITERATIONS):
        gaps = shifted_poles - offset[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        derivatives = terms / gaps
        low = np.where(residual < 0, offset, low)
        high = np.where(residual > 0, offset, high)
        converged = np.abs(residual) <= 8 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        converged |= high - low <= 4 * EPSILON * np.abs(offset)
        if converged.all():
            return origin + offset, gaps
        # Approximate the poles on each side by a single pole with the same derivative, giving a quadratic equation.
        left_weight = derivatives.sum(axis=1, where=left_mask) * (left - offset) ** 2
        right_weight = derivatives.sum(axis=1, where=~left_mask) * (right - offset) ** 2
        a = residual - left_weight / (left - offset) - right_weight / (right - offset)
        b = a * (left + right) + left_weight + right_weight
        c = left_weight * right + right_weight * left
        sqrt_discriminant = np.sqrt(np.abs(b**2 - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        offset = np.where(
            converged,
            offset,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
        )
    raise ArithmeticError(
        f"a secular equation was not solved in {MAX_ITERATIONS} iterations"
    )


def _deflate_ties(
    eigvals: np.ndarray, eigvecs: np.ndarray, coeffs: np.ndarray, tolerance: float
) -> None:
    """Deflate repeated eigenvalues in place using Householder reflections.

    In each run of equal eigenvalues, only the last eigenvector keeps a nonzero update coefficient.
    """
    tied = np.concatenate([[False], np.diff(eigvals) <= tolerance, [False]])
    for first, last in np.flatnonzero(np.diff(tied)).reshape(-1, 2):
        run = slice(first, last + 1)
        if signed_norm := np.copysign(np.linalg.norm(coeffs[run]), coeffs[last]):
            reflector = coeffs[run] / signed_norm
            reflector[-1] += 1
            eigvecs[:, run] -= np.outer(
                eigvecs[:, run] @ reflector, reflector / reflector[-1]
            )
            coeffs[run], coeffs[last] = 0, -signed_norm


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors (as columns) after adding ``outer(update, update)``."""
    if not (squared_norm := update @ update):
        return eigvals, eigvecs
    scale = max(eigvals[-1], squared_norm)
    eigvals, eigvecs, coeffs = (
        eigvals / scale,
        eigvecs.copy(),
        update @ eigvecs / np.sqrt(scale),
    )
    _deflate_ties(eigvals, eigvecs, coeffs, 8 * EPSILON)
    active = np.flatnonzero(
        np.abs(coeffs) * np.sqrt(squared_norm / scale) > 8 * EPSILON
    )
    if len(active):
        poles = eigvals[active]
        eigvals[active], gaps = _solve_secular_equation(poles, coeffs[active] ** 2)
        pole_diffs = poles - poles[:, None] + np.eye(len(active))
        rotation = (
            np.copysign(
                np.sqrt(np.abs(np.prod(gaps / pole_diffs, axis=0))), coeffs[active]
            )
            / gaps
        )
        eigvecs[:, active] = (
            eigvecs[:, active]
            @ (rotation / np.linalg.norm(rotation, axis=1, keepdims=True)).T
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order] * scale, eigvecs[:, order]


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of points, and the eigendecomposition of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_points(self, points: np.ndarray) -> Spectrum:
        """Return the spectrum with a batch of points added, applying one rank-one update per centred row.

        A batch with more rows than dimensions is first reduced to its square QR factor, which has the same scatter.
        """
        mean = points.mean(axis=0)
        centred = points - mean
        return self._with(
            len(points),
            mean,
            np.linalg.qr(centred, "r") if len(centred) > len(mean) else centred,
        )

    def merge(self, other: Spectrum) -> Spectrum:
        """Merge with another spectrum, applying one rank-one update per eigenpair."""
        return self._with(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _with(self, count: int, mean: np.ndarray, updates: np.ndarray) -> Spectrum:
        total = self.count + count
        mean_delta = mean - self.mean
        eigvals, eigvecs = self.values, self.vectors
        # Recentring both sets of points on the combined mean takes one extra rank-one update.
        for update in (*updates, mean_delta * np.sqrt(self.count * count / total)):
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, update)
        return Spectrum(
            total, self.mean + mean_delta * (count / total), eigvals, eigvecs
        )
