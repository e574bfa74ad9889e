"""Forecasting for many daily time series. Daily granularity bounds the size of a series; each gets its own model."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.batches import map_series
from tallyloom.operators.ordering import Ordered

# Require four weeks of history so that weekly seasonality is observed several times.
MIN_DAYS = 28

_RANK_TOLERANCE = 1e-11

# Trend changepoints are limited to the first 80% of the history, leaving enough data to estimate the final slope.
_NUM_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
_CHANGEPOINT_PENALTY = 0.01
_WEEKLY_PENALTY = 0.1


def _fit_predict_arima(
    values: np.ndarray, steps: int, p: int = 5, d: int = 1
) -> np.ndarray:
    """Fit ARIMA(p, d, 0) without a constant by conditional least squares and forecast ``steps`` values."""
    if d:
        return (
            values[-1] + _fit_predict_arima(np.diff(values), steps, p, d - 1).cumsum()
        )
    windows = sliding_window_view(values, p + 1)
    coefs = np.linalg.lstsq(windows[:, :p], windows[:, p], rcond=_RANK_TOLERANCE)[0]
    extended = np.append(values[-p:], np.zeros(steps))
    for step in range(steps):
        extended[p + step] = extended[step : p + step] @ coefs
    return extended[p:]


def _fit_additive_model(
    dates: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a piecewise linear trend and weekly seasonality, following Taylor and Letham (2018).

    The model is trained on the first ``len(values)`` dates. Returns the trend, weekly component and leverage for all
    ``dates``. Leverage is the variance of the fitted value relative to the noise variance.
    """
    n_train = len(values)
    epoch_days = dates.astype(np.int64)
    time = (epoch_days - epoch_days[0]) / (epoch_days[n_train - 1] - epoch_days[0])
    knots = time[
        np.unique(
            np.linspace(
                0, _CHANGEPOINT_RANGE * (n_train - 1), _NUM_CHANGEPOINTS + 1
            ).astype(int)
        )[1:]
    ]
    weekdays = np.eye(7)[epoch_days % 7] - 1 / 7
    design = np.column_stack(
        [weekdays, np.ones(len(time)), time, np.maximum(time[:, None] - knots, 0)]
    )
    penalty = np.diag(
        [_WEEKLY_PENALTY] * 7 + [0, 0] + [_CHANGEPOINT_PENALTY] * len(knots)
    )
    covariance = np.linalg.inv(design[:n_train].T @ design[:n_train] + penalty)
    coefs = covariance @ (design[:n_train].T @ (values - values[0]))
    return (
        values[0] + design[:, 7:] @ coefs[7:],
        weekdays @ coefs[:7],
        (design @ covariance * design).sum(1),
    )


def arima_forecast(
    series: Ordered, col: str, p: int = 5, d: int = 1, steps: int = 10
) -> DataFrame:
    """Forecast each series of at least ``MIN_DAYS`` values with ARIMA(p, d, 0).

    Returns ``step_no``, ``forecast_date`` and ``forecast`` for each step.
    """

    def forecast_series(dates: np.ndarray, values: np.ndarray) -> tuple:
        horizons = np.arange(1, steps + 1)
        return horizons, dates[-1] + horizons, _fit_predict_arima(values, steps, p, d)

    schema = "step_no int, forecast_date date, forecast double"
    return map_series(
        series, [*series.order, col], forecast_series, schema, max(MIN_DAYS, p + d + 1)
    )


def additive_forecast(
    series: Ordered, col: str, steps: int = 10, coverage: float = 0.8
) -> DataFrame:
    """Return ``actual``, ``trend``, ``weekly`` and ``forecast`` for each observed day and ``steps`` future days.

    ``forecast`` is the sum of ``trend`` and ``weekly``. The prediction interval from ``lower`` to ``upper`` is based on
    the quantiles of the series' residuals, and widens as the trend is extrapolated.
    """

    def forecast_series(dates: np.ndarray, values: np.ndarray) -> tuple:
        n_train = len(values)
        dates = np.append(dates, dates[-1] + np.arange(1, steps + 1))
        trend, weekly, leverage = _fit_additive_model(dates, values)
        fitted = trend + weekly
        q_low, q_high = np.quantile(
            values - fitted[:n_train], [(1 - coverage) / 2, (1 + coverage) / 2]
        )
        interval_scale = np.append(np.ones(n_train), np.sqrt(1 + leverage[n_train:]))
        actual = np.append(values, np.full(steps, np.nan))
        lower = fitted + min(q_low, 0) * interval_scale
        upper = fitted + max(q_high, 0) * interval_scale
        return dates, actual, trend, weekly, fitted, lower, upper

    (date_col,) = series.order
    schema = f"{date_col} date, actual double, trend double, weekly double, forecast double, lower double, upper double"
    return map_series(series, [date_col, col], forecast_series, schema, MIN_DAYS)


def backtest(series: Ordered, col: str, holdout_size: int = 10) -> DataFrame:
    """Return each model's mean absolute error on the last ``holdout_size`` values per series, and ``best_model``."""
    models = ("naive", "arima", "additive")

    def evaluate_models(dates: np.ndarray, values: np.ndarray) -> tuple:
        train = values[:-holdout_size]
        test = values[-holdout_size:]
        trend, weekly, _ = _fit_additive_model(dates, train)
        predictions = (
            train[-1],
            _fit_predict_arima(train, holdout_size),
            (trend + weekly)[-holdout_size:],
        )
        return [len(train)], *(
            [np.abs(prediction - test).mean()] for prediction in predictions
        )

    schema = ", ".join(["n_train int", *(f"{model}_error double" for model in models)])
    scores = map_series(
        series, [*series.order, col], evaluate_models, schema, MIN_DAYS + holdout_size
    )
    errors = F.array(*[f"{model}_error" for model in models])
    best_position = F.array_position(errors, F.array_min(errors)).cast("int")
    return scores.withColumn(
        "best_model", F.element_at(F.lit(list(models)), best_position)
    )
