"""Spline interpolation for short series: resampling onto a uniform grid and filling gaps."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.operators.batches import map_series
from tallyloom.operators.ordering import Ordered

_ROWS_PER_SEGMENT = 3


def _solve_tridiagonal(
    lower: list, diagonal: list, upper: list, right: list
) -> np.ndarray:
    for i in range(1, len(diagonal)):
        factor = lower[i - 1] / diagonal[i - 1]
        diagonal[i] -= factor * upper[i - 1]
        right[i] -= factor * right[i - 1]
    right[-1] /= diagonal[-1]
    for i in reversed(range(len(diagonal) - 1)):
        right[i] = (right[i] - upper[i] * right[i + 1]) / diagonal[i]
    return np.array(right)


def _solve_pentadiagonal(bands: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a symmetric positive-definite banded system, where ``bands[k, i]`` is the matrix entry ``(i, i + k)``."""
    size = len(right)
    diagonal, upper1, upper2, x = np.pad([*bands, right], ((0, 0), (0, 2))).tolist()
    for i in range(size):
        factor1 = upper1[i] / diagonal[i]
        factor2 = upper2[i] / diagonal[i]
        diagonal[i + 1] -= factor1 * upper1[i]
        upper1[i + 1] -= factor1 * upper2[i]
        diagonal[i + 2] -= factor2 * upper2[i]
        x[i + 1] -= factor1 * x[i]
        x[i + 2] -= factor2 * x[i]
    for i in reversed(range(size)):
        x[i] = (x[i] - upper1[i] * x[i + 1] - upper2[i] * x[i + 2]) / diagonal[i]
    return np.array(x[:size])


def _interpolate_cubic(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> np.ndarray:
    """Evaluate the not-a-knot cubic spline (de Boor 1978) at ``x_new`` by solving for its slopes at the knots."""
    h = np.diff(x)
    secant = np.diff(y) / h

    def boundary_rhs(outer: int, inner: int) -> float:
        h_sum = h[outer] + h[inner]
        return (
            (h[outer] + 2 * h_sum) * h[inner] * secant[outer]
            + h[outer] ** 2 * secant[inner]
        ) / h_sum

    slope = _solve_tridiagonal(
        lower=[*h[1:], h[-1] + h[-2]],
        diagonal=[h[1], *(2 * (h[:-1] + h[1:])), h[-2]],
        upper=[h[0] + h[1], *h[:-1]],
        right=[
            boundary_rhs(0, 1),
            *(3 * (h[1:] * secant[:-1] + h[:-1] * secant[1:])),
            boundary_rhs(-1, -2),
        ],
    )
    i = np.clip(np.searchsorted(x, x_new, "right") - 1, 0, len(h) - 1)
    t = (x_new - x[i]) / h[i]
    cubic_correction = (slope[i] - secant[i]) * (1 - t) - (slope[i + 1] - secant[i]) * t
    return y[i] * (1 - t) + y[i + 1] * t + h[i] * t * (1 - t) * cubic_correction


def resample_uniform(series: Ordered, col: str, n: int = 50) -> DataFrame:
    """Resample each series of two or more values onto ``n`` evenly spaced points.

    The series must be ordered by a single numeric or date column. Each ``point_no`` has an ``offset`` from the start
    of the series (in days, for dates) and ``linear`` and ``cubic`` interpolated values. ``cubic`` is NULL for series
    with fewer than four values.
    """

    def resample(order_values: np.ndarray, values: np.ndarray) -> tuple:
        x = (order_values - order_values[0]).astype(float)
        grid = np.arange(n) / (n - 1) * x[-1]
        cubic = (
            _interpolate_cubic(x, values, grid) if len(x) >= 4 else np.full(n, np.nan)
        )
        return np.arange(n), grid, np.interp(grid, x, values), cubic

    schema = "point_no int, offset double, linear double, cubic double"
    return map_series(series, [*series.order, col], resample, schema, min_length=2)


def _smooth_quadratic(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Fit a penalised quadratic B-spline (Eilers and Marx 1996) to non-NaN values and evaluate it at every position."""
    is_observed = ~np.isnan(values)
    n_segments = max(len(values) // _ROWS_PER_SEGMENT, 1)
    x = np.linspace(0, n_segments, len(values))
    segment = np.minimum(x.astype(int), n_segments - 1)
    t = x - segment
    basis = np.column_stack([(1 - t) ** 2 / 2, 0.5 + t * (1 - t), t**2 / 2])
    basis_indices = segment[:, None] + np.arange(3)

    # Only second differences are penalised, so linear data is reproduced exactly.
    penalty = np.tile(np.sqrt(smoothing) * np.array([1, -2, 1]), (n_segments, 1))
    design = np.vstack([basis[is_observed], penalty])
    col_offsets = np.append(segment[is_observed], np.arange(n_segments))
    bands = np.zeros((3, n_segments + 2))
    for a, b in combinations_with_replacement(range(3), 2):
        bands[b - a] += np.bincount(
            col_offsets + a, design[:, a] * design[:, b], n_segments + 2
        )
    rhs = np.bincount(
        basis_indices[is_observed].ravel(),
        (basis * values[:, None])[is_observed].ravel(),
        n_segments + 2,
    )
    return (basis * _solve_pentadiagonal(bands, rhs)[basis_indices]).sum(axis=1)


def interpolate_spline(series: Ordered, col: str, smoothing: float = 1.0) -> DataFrame:
    """Fill gaps in evenly spaced series using a quadratic smoothing spline, and flag them with ``was_filled``.

    Observed values are unchanged. Leading gaps are not filled, nor are series with only one observed value.
    """
    (order_col,) = series.order

    def fill(order_values: np.ndarray, values: np.ndarray) -> tuple:
        observed_counts = np.cumsum(~np.isnan(values))
        fill_mask = np.isnan(values) & (observed_counts > 0) & (observed_counts[-1] > 1)
        filled = (
            np.where(fill_mask, _smooth_quadratic(values, smoothing), values)
            if fill_mask.any()
            else values
        )
        return order_values, filled, fill_mask

    schema = f"{order_col} {series.rows.schema[order_col].dataType.simpleString()}, {col} double, was_filled boolean"
    return map_series(series, [order_col, col], fill, schema)
