"""Means, covariances and least-squares fits computed from a single aggregation with a fixed-size result."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

RIDGE_PENALTY = 1e-4
# The last bits of floating-point sums depend on task order, so parameters are rounded for reproducibility.
PARAMETER_DIGITS = 6


def moment_sums(columns: Sequence[str]) -> Column:
    """Aggregate rows to the count, sums and pairwise product sums of ``columns``."""
    column_pairs = combinations_with_replacement(["1D", *columns], 2)
    return expr(f"array({', '.join(f'sum({a} * {b})' for a, b in column_pairs)})")


def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and sample covariance matrix from one `moment_sums` result or a batch of them."""
    size = isqrt(2 * sums.shape[-1])
    row_idx, col_idx = np.triu_indices(size)
    gram = np.zeros((*sums.shape[:-1], size, size))
    gram[..., row_idx, col_idx] = gram[..., col_idx, row_idx] = sums
    count = gram[..., :1, :1]
    scatter = gram[..., 1:, 1:] - gram[..., 1:, :1] * gram[..., :1, 1:] / count
    return gram[..., 0, 1:] / count[..., 0], scatter / np.maximum(count - 1, 1)


def linear_combination(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    """Build a column expression for a fitted linear model, so that scoring needs no Python UDF."""
    weighted_features = zip([intercept, *weights], ["1", *features], strict=True)
    terms = (
        f"{weight:.{PARAMETER_DIGITS}f}D * {name}" for weight, name in weighted_features
    )
    return expr(" + ".join(terms))


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str]
) -> Column | None:
    """Fit a linear regression with a small ridge penalty in one pass. Return None if the input is empty."""
    sums = df.select(moment_sums([target, *features])).first()[0]
    if not sums[0]:
        return None
    mean, covariance = compute_mean_and_covariance(np.array(sums))
    weights = np.linalg.solve(
        covariance[1:, 1:] + RIDGE_PENALTY * np.eye(len(features)), covariance[0, 1:]
    )
    return linear_combination(mean[0] - weights @ mean[1:], weights, features)
