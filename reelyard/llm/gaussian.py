"""Sufficient statistics, covariance factorisation and distances for multivariate normal models.

The *moments* of a set of vectors x are the row-major upper triangle of the sum of (1, x)(1, x)'. They contain
the count, sums and cross products, and are additive across sets.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np

from reelyard.functions.sql import bind


def moment_terms(vector: str, dimensions: int) -> list[str]:
    """Return a SQL expression for each moment of a single vector."""
    components = ["1D", *(f"{vector}[{axis}]" for axis in range(dimensions))]
    return [f"{a} * {b}" for a, b in combinations_with_replacement(components, 2)]


def point_moments(points: np.ndarray) -> np.ndarray:
    """Compute the per-row moments of ``points``."""
    augmented = np.column_stack([np.ones(len(points)), points])
    rows, columns = np.triu_indices(augmented.shape[1])
    return augmented[:, rows] * augmented[:, columns]


def mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the maximum-likelihood mean and covariance from the moments along the last axis."""
    matrix_size = math.isqrt(2 * moments.shape[-1])
    rows, columns = np.triu_indices(matrix_size)
    moment_matrix = np.zeros((*moments.shape[:-1], matrix_size, matrix_size))
    moment_matrix[..., rows, columns] = moment_matrix[..., columns, rows] = (
        moments / moments[..., :1]
    )
    mean = moment_matrix[..., 0, 1:]
    return mean, moment_matrix[..., 1:, 1:] - mean[..., :, None] * mean[..., None, :]


def factorise(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitening matrix (inverse Cholesky factor) and log-determinant of ``covariance``."""
    factor = np.linalg.cholesky(covariance)
    return np.linalg.inv(factor), 2 * np.log(
        np.diagonal(factor, axis1=-2, axis2=-1)
    ).sum(axis=-1)


def squared_distance(vector: str, centre: str, whitening: str) -> str:
    """Build SQL for the squared Mahalanobis distance. ``whitening`` is the matrix as an array of rows."""
    whitened = "aggregate(zip_with(weights, deviation, (w, d) -> w * d), 0D, (dot, term) -> dot + term)"
    sum_of_squares = (
        f"aggregate({whitening}, 0D, (total, weights) -> total + pow({whitened}, 2))"
    )
    return bind(
        "deviation", f"zip_with({vector}, {centre}, (v, c) -> v - c)", sum_of_squares
    )


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``x`` using the incomplete gamma recurrence."""
    half_x = x / 2
    probability = math.erf(math.sqrt(half_x)) if dof % 2 else 1.0
    for k in range(dof % 2, dof, 2):
        probability -= half_x ** (k / 2) * math.exp(-half_x) / math.gamma(k / 2 + 1)
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
