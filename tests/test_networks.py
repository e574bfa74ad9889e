import json

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tallyloom.models.networks import Dense, Lstm
from tallyloom.models.neural import lstm_predict, mlp_classify
from tallyloom.models.training import TrainingConfig, train
from tallyloom.operators.ordering import Ordered
from tallyloom.plans.energy.models import lstm_next_day
from tallyloom.plans.energy.sql import DAILY_LOAD_FEATURES
from tests.support import to_sorted_pandas, load, run_sql


def log_loss(chance, truth):
    return -np.log(np.where(truth == 1, chance, 1 - chance)).mean()


def squared_error(output, truth):
    return ((output - truth) ** 2).sum(1).mean()


@pytest.mark.parametrize(
    ("network", "n_outputs", "loss"),
    [
        (Dense((3, 6, 4, 1), True), 1, log_loss),
        (Dense((3, 2, 3), False), 3, squared_error),
        (Lstm(4), 1, squared_error),
    ],
)
def test_gradients_match_finite_differences(network, n_outputs, loss):
    rng = np.random.default_rng(0)
    weights = network.initial(rng)
    x = rng.normal(size=(9, 3))
    y = rng.integers(2, size=(9, n_outputs))
    assert network.loss(weights, x, y) == pytest.approx(
        loss(network.outputs(weights, x), y)
    )
    for param, gradient in zip(weights, network.gradients(weights, x, y), strict=True):
        for index in np.ndindex(param.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                param[index] += delta
                losses.append(loss(network.outputs(weights, x), y))
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_model_averaging_learns_nonlinear_decision_boundary(spark):
    points_df = spark.range(40_000).selectExpr(
        "id", "sin(id) AS a", "cos(3.7 * id) AS b", "int(a * b > 0) AS truth"
    )
    partly_labelled_df = points_df.selectExpr(
        "*", "if(id < 36000, truth, NULL) AS y"
    ).orderBy("truth")
    holdout = to_sorted_pandas(
        mlp_classify(partly_labelled_df, ["a", "b"], "y").where("y IS NULL"), "id"
    )
    assert (holdout.predicted == holdout.truth).mean() > 0.97


def test_training_is_independent_of_partitioning(spark, caplog):
    points_df = spark.range(150_000).selectExpr(
        "id", "sin(id) AS a", "cos(3.7 * id) AS b", "int(a * b > 0) AS y"
    )
    network = Dense((2, 8, 1), log_loss=True)
    config = TrainingConfig(max_epochs=3)
    first_model, second_model = (
        train(points_df.repartition(n), "ab", "y", network, config) for n in (1, 23)
    )
    assert_array_equal(
        np.concatenate(first_model.weights, axis=None),
        np.concatenate(second_model.weights, axis=None),
    )
    assert "still falling" in caplog.text


def test_predictions_are_null_without_labels(spark):
    unlabelled_df = spark.range(3).selectExpr("double(id) AS a", "int(NULL) AS y")
    assert (
        mlp_classify(unlabelled_df, ["a"], "y")
        .where("probability IS NULL AND predicted IS NULL")
        .count()
        == 3
    )


def test_lstm_error_is_comparable_to_linear_baseline(spark, data_dir):
    daily_features = (
        run_sql(data_dir, DAILY_LOAD_FEATURES)
        .to_pandas()
        .dropna(subset="power_kw_lag1")
    )
    predictions = to_sorted_pandas(
        lstm_next_day(spark, data_dir), "consumer_id", "read_date"
    )
    assert_allclose(
        predictions.previous_kw,
        daily_features.sort_values(["consumer_id", "read_date"]).power_kw_lag1,
    )
    baseline = np.polyval(
        np.polyfit(predictions.previous_kw, predictions.actual_kw, 1),
        predictions.previous_kw,
    )
    assert ((predictions.predicted_kw - predictions.actual_kw) ** 2).sum() < 1.2 * (
        (baseline - predictions.actual_kw) ** 2
    ).sum()
    assert predictions.groupby("previous_kw").predicted_kw.nunique().max() == 1


def test_lstm_with_multi_step_lookback_fits_sine_wave(spark):
    sine_wave = Ordered.long(spark.range(2000).selectExpr("id", "sin(id) AS x"), ["id"])
    predictions = to_sorted_pandas(lstm_predict(sine_wave, "x", lookback=3), "id")
    assert len(predictions) == 1997
    assert ((predictions.predicted - predictions.x) ** 2).mean() < 0.005
