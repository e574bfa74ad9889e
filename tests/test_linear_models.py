"""Test linear models against NumPy fits on the same data."""

import math

import numpy as np
import pandas as pd
import pytest
from tallyloom.plans.energy.models import bayesian_power_regression
from tallyloom.plans.retail.reports import REVENUE_MODELS, orders_revenue_models
from tallyloom.plans.retail.sql import CLEAN_ORDERS
from tests.support import assert_rows_equal, load, run_sql


def fit_min_norm_least_squares(
    x: pd.DataFrame, y: pd.Series
) -> tuple[float, np.ndarray, float]:
    weights = np.linalg.lstsq(x - x.mean(), y - y.mean(), rcond=1e-9)[0]
    intercept = y.mean() - x.mean() @ weights
    return intercept, weights, ((y - intercept - x @ weights) ** 2).mean()


def test_revenue_models(spark, data_dir):
    orders = run_sql(data_dir, CLEAN_ORDERS).to_pandas().dropna(subset="total")
    expected = []
    for model, features in REVENUE_MODELS.items():
        x = orders[features]
        intercept, weights, mse = fit_min_norm_least_squares(
            (x - x.mean()) / x.std(ddof=0), orders.total
        )
        expected.append(
            (model, len(orders), intercept, *[*weights, None, None][:3], mse)
        )
    assert_rows_equal(orders_revenue_models(spark, data_dir), expected)


def test_bayesian_ridge_converges_to_fixed_point(spark, data_dir):
    x, y = (
        load(data_dir, "meter_readings")[["temperature_c", "power_kw"]]
        .dropna()
        .to_numpy()
        .T
    )
    (fit,) = bayesian_power_regression(spark, data_dir).collect()
    assert (fit.ols_slope, fit.ols_intercept) == pytest.approx(np.polyfit(x, y, 1))

    data_precision = fit.noise_precision * len(x) * x.var()
    effective_dof = data_precision / (fit.weight_precision + data_precision)
    rss = ((y - fit.intercept - fit.slope * x) ** 2).sum()
    assert fit.slope == pytest.approx(effective_dof * fit.ols_slope, rel=1e-9)
    assert fit.weight_precision == pytest.approx(
        (effective_dof + 2e-6) / (fit.slope**2 + 2e-6), rel=1e-9
    )
    assert fit.noise_precision == pytest.approx(
        (len(x) - effective_dof + 2e-6) / (rss + 2e-6), rel=1e-9
    )
