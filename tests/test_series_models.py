"""Test per-series models and interpolation against NumPy reference implementations and synthetic signals."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyloom.models.forecast import additive_forecast
from tallyloom.models.hidden_markov import fit_hidden_states
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.signals import cross_correlate
from tallyloom.operators.splines import interpolate_spline
from tallyloom.plans.energy import models
from tallyloom.plans.solar.jobs import solar_regrid, solar_spline_fill
from tests.support import NAN, assert_rows_equal, to_sorted_pandas, load


def load_daily_series(data_dir, table, key_col, time_col, value_col, min_days):
    pdf = load(data_dir, table).dropna(subset=[key_col, time_col, value_col])
    means = pdf.groupby(
        [pdf[key_col].astype(int), pd.to_datetime(pdf[time_col]).dt.normalize()]
    )[value_col].mean()
    return {
        key: daily.droplevel(0)
        for key, daily in means.groupby(level=0)
        if len(daily) >= min_days
    }


def load_daily_demand(data_dir, min_days):
    return load_daily_series(
        data_dir, "meter_readings", "consumer_id", "read_at", "power_kw", min_days
    )


def load_daily_solar_output(data_dir, min_days):
    return load_daily_series(
        data_dir, "solar_days", "plant_id", "obs_date", "output_kwh", min_days
    )


def make_ordered_series(spark, **columns):
    return Ordered.short(
        spark.createDataFrame(pd.DataFrame(columns).reset_index()), ["index"]
    )


def arima(values):
    diffs = list(np.diff(values))
    lagged = [diffs[end - 5 : end] for end in range(5, len(diffs))]
    coefficients = np.linalg.pinv(lagged) @ diffs[5:]
    for _ in range(10):
        diffs.append(coefficients @ diffs[-5:])
    return values[-1] + np.cumsum(diffs[-10:])


def test_arima_forecast(spark, data_dir):
    expected = [
        (
            consumer_id,
            step,
            (daily.index[-1] + pd.Timedelta(days=step)).date(),
            forecast,
        )
        for consumer_id, daily in load_daily_demand(data_dir, 28).items()
        for step, forecast in enumerate(arima(daily.to_numpy()), 1)
    ]
    assert_rows_equal(models.arima_demand_forecast(spark, data_dir), expected)


def test_backtest(spark, data_dir):
    actual = to_sorted_pandas(models.forecast_backtest(spark, data_dir), "consumer_id")
    for row, (consumer_id, daily) in zip(
        actual.itertuples(), load_daily_demand(data_dir, 38).items(), strict=True
    ):
        train, holdout = np.split(daily.to_numpy(), [-10])
        assert (row.consumer_id, row.n_train) == (consumer_id, len(train))
        assert_allclose(
            [row.naive_error, row.arima_error],
            [abs(holdout - forecast).mean() for forecast in (train[-1], arima(train))],
        )
    assert list(actual.best_model + "_error") == list(
        actual.filter(like="_error").idxmin(axis=1)
    )


def test_additive_forecast_outperforms_linear_fit_and_has_80_percent_coverage(
    spark, data_dir
):
    actual = to_sorted_pandas(
        models.additive_demand_forecast(spark, data_dir), "consumer_id", "read_date"
    )
    linear_sse = 0
    for (_, group), daily in zip(
        actual.groupby("consumer_id"),
        load_daily_demand(data_dir, 28).values(),
        strict=True,
    ):
        assert_allclose(group.actual_kw, [*daily, *[NAN] * 10])
        assert_allclose(
            [group.weekly[-7:].sum(), *np.diff(group.trend[-11:], 2)], 0, atol=1e-9
        )
        elapsed_days = (daily.index - daily.index[0]).days
        linear_sse += (
            (np.polyval(np.polyfit(elapsed_days, daily, 1), elapsed_days) - daily) ** 2
        ).sum()
    history = actual.dropna()
    assert_allclose(actual.forecast_kw, actual.trend + actual.weekly)
    assert actual.forecast_kw.between(actual.lower_kw, actual.upper_kw).all()
    assert (
        0.75
        < history.actual_kw.between(history.lower_kw, history.upper_kw).mean()
        < 0.85
    )
    assert ((history.forecast_kw - history.actual_kw) ** 2).sum() < 0.9 * linear_sse


def test_additive_forecast_recovers_trend_change_point_and_weekend_effect(spark):
    step = np.arange(130)
    expected = 20 + 0.1 * step - 0.3 * np.maximum(step - 60, 0) + 4.0 * (step % 7 > 4)
    train = pd.DataFrame(
        {"day": pd.date_range("2026-01-05", periods=120).date, "x": expected[:120]}
    ).drop(range(30, 41))
    actual = to_sorted_pandas(
        additive_forecast(Ordered.short(spark.createDataFrame(train), ["day"]), "x"),
        "day",
    )
    assert_allclose(actual.forecast[-10:], expected[-10:], atol=0.2)


def hmm_log_probabilities(model, values):
    p_stay = model.stay_chances
    z_scores = (np.asarray(values)[:, None] - model.state_means) / model.state_stddevs
    log_emission = -0.5 * z_scores**2 - np.log(model.state_stddevs * np.sqrt(2 * np.pi))
    return (
        np.log(model.start_chances),
        np.log([[p_stay[0], 1 - p_stay[0]], [1 - p_stay[1], p_stay[1]]]),
        log_emission,
    )


def path_log_probability(path, log_start, log_transition, log_emission):
    return (
        log_start[path[0]]
        + log_transition[path[:-1], path[1:]].sum()
        + log_emission[np.arange(len(path)), path].sum()
    )


def test_hidden_states_match_brute_force_search(spark):
    values = [9.1, 8.7, 9.4, 2.2, 1.9, 4.9, 2.4, 1.7, 8.8, 9.9]
    (model,) = to_sorted_pandas(
        fit_hidden_states(make_ordered_series(spark, x=values), "x", min_length=2)
    ).itertuples()
    paths = np.array(list(product([0, 1], repeat=len(values))))
    log_probs = [
        path_log_probability(path, *hmm_log_probabilities(model, values))
        for path in paths
    ]
    assert (
        list(model.states)
        == list(paths[np.argmax(log_probs)])
        == [1, 1, 1, 0, 0, 0, 0, 0, 1, 1]
    )
    assert model.log_likelihood == pytest.approx(np.logaddexp.reduce(log_probs))


def test_hidden_states_for_variable_length_series(spark, data_dir):
    series = [
        daily
        for daily in load_daily_demand(data_dir, 28).values()
        if np.ptp(daily) > 1e-9
    ]
    actual = to_sorted_pandas(
        models.hidden_consumption_states(spark, data_dir), "consumer_id"
    )
    for model, daily in zip(actual.itertuples(), series, strict=True):
        log_start, log_transition, log_emission = hmm_log_probabilities(model, daily)
        forward = viterbi = log_start + log_emission[0]
        for step_emission in log_emission[1:]:
            forward = (
                np.logaddexp.reduce(forward[:, None] + log_transition) + step_emission
            )
            viterbi = (viterbi[:, None] + log_transition).max(0) + step_emission
        assert model.state_means[0] <= model.state_means[1]
        assert model.log_likelihood == pytest.approx(np.logaddexp.reduce(forward))
        assert path_log_probability(
            model.states, log_start, log_transition, log_emission
        ) == pytest.approx(viterbi.max())
    gaussian_log_likelihoods = [
        -len(daily) / 2 * (1 + np.log(2 * np.pi * daily.var(ddof=0)))
        for daily in series
    ]
    assert (actual.log_likelihood > gaussian_log_likelihoods).mean() > 0.95


def not_a_knot_spline(x, y, x_new):
    """Evaluate a cubic spline in the truncated power basis, with no knots at the second and second-to-last points."""

    def build_basis(points):
        return np.column_stack(
            [np.vander(points, 4), np.maximum(points[:, None] - x[2:-2], 0) ** 3]
        )

    return build_basis(x_new) @ np.linalg.solve(build_basis(x), y)


def test_regridding(spark, data_dir):
    actual = to_sorted_pandas(
        solar_regrid(spark, data_dir), "plant_id", "point_no"
    ).groupby("plant_id")
    for (_, group), daily in zip(
        actual, load_daily_solar_output(data_dir, 2).values(), strict=True
    ):
        x = (daily.index - daily.index[0]).days.to_numpy(float)
        grid = np.linspace(0, x[-1], 50)
        assert_allclose(group.day_offset, grid)
        assert_allclose(group.linear_kwh, np.interp(grid, x, daily), atol=1e-9)
        assert_allclose(
            group.cubic_kwh,
            not_a_knot_spline(x, daily, grid) if len(x) > 3 else NAN,
            atol=1e-7 * daily.max(),
        )


def test_spline_fill_adds_missing_dates_and_preserves_observed_values(spark, data_dir):
    actual = to_sorted_pandas(
        solar_spline_fill(spark, data_dir), "plant_id", "obs_date"
    ).groupby("plant_id")
    for (_, group), daily in zip(
        actual, load_daily_solar_output(data_dir, 1).values(), strict=True
    ):
        assert list(group.was_filled) == list(daily.asfreq("D").isna())
        assert_allclose(group.output_kwh[~group.was_filled], daily)
        assert group.output_kwh[group.was_filled].between(0, 1.5 * daily.max()).all()


def test_smoothing_spline_reproduces_linear_data_and_skips_leading_gap(spark):
    filled = interpolate_spline(
        make_ordered_series(spark, x=[NAN, 3, NAN, NAN, 9, 11, NAN, 15, NAN]), "x"
    )
    assert_allclose(
        to_sorted_pandas(filled, "index").x, [NAN, 3, 5, 7, 9, 11, 13, 15, 17]
    )


def test_smoothing_spline_outperforms_linear_interpolation_on_held_out_values(spark):
    rng = np.random.default_rng(2)
    signal = np.sin(np.arange(300) / 15)
    noisy = pd.Series(signal + rng.normal(0, 0.2, 300)).mask(np.arange(300) % 10 > 7)
    filled = to_sorted_pandas(
        interpolate_spline(make_ordered_series(spark, x=noisy), "x"), "index"
    )
    assert (filled.x - signal)[filled.was_filled].std() < 0.7 * (
        noisy.interpolate() - signal
    )[filled.was_filled].std()


def test_smoothing_spline_error_is_independent_of_series_length(spark):
    def mean_absolute_error(n_days):
        signal = pd.Series(100 * np.sin(np.arange(n_days) * np.pi / 10))
        filled = to_sorted_pandas(
            interpolate_spline(
                make_ordered_series(spark, x=signal.mask(np.arange(n_days) % 7 == 3)),
                "x",
            ),
            "index",
        )
        return (filled.x - signal)[filled.was_filled].abs().mean()

    assert mean_absolute_error(12_000) == pytest.approx(
        mean_absolute_error(3000), rel=0.02
    )


def test_cross_correlation_of_delayed_signal_peaks_at_negative_lag(spark):
    pulses = make_ordered_series(spark, x=[0.0, 2.0, 0.0, 0.0], y=[0.0, 0.0, 3.0, 1.0])
    assert_rows_equal(
        cross_correlate(pulses, "x", "y", max_lag=1),
        [(-1, 6.0, True), (0, 0.0, False), (1, 0.0, False)],
    )


def test_cross_correlate_refuses_to_collect_long_series_into_one_row(spark):
    with pytest.raises(ValueError, match="resample"):
        cross_correlate(Ordered.long(spark.range(9), ["id"]), "id", "id")
