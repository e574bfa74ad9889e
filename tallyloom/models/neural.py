"""Small neural networks for classification, imputation and one-step-ahead forecasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import nan_to_null
from tallyloom.models.linear import with_prediction
from tallyloom.models.networks import Dense, Lstm
from tallyloom.models.training import TrainingConfig, train
from tallyloom.operators.batches import to_vector
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.scaling import fit_scalers
from tallyloom.operators.series import lag_features
from tallyloom.sources.workspace import stage_to_parquet

_MIN_PROBABILITY = 1e-15


def mlp_classify(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    hidden_sizes: Sequence[int] = (64, 32),
    config: TrainingConfig = TrainingConfig(learning_rate=0.003),
) -> DataFrame:
    """Train an MLP on a 0/1 label and add ``probability`` and ``predicted`` to all rows with no missing features."""
    model = train(
        df,
        features,
        [label],
        Dense((len(features), *hidden_sizes, 1), log_loss=True),
        config,
    )
    return with_prediction(
        drop_missing(df, features),
        model.outputs(features)[0] if model.n_rows else F.lit(None),
    )


def classification_scores(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with ``n_rows``, mean ``log_loss`` and ``accuracy``, computed over the labelled predictions."""
    true_class_prob = F.when(F.col(label) == 1, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    return drop_missing(predictions, [label]).agg(
        F.count("*").alias("n_rows"),
        F.avg(-F.log(F.greatest(true_class_prob, F.lit(_MIN_PROBABILITY)))).alias(
            "log_loss"
        ),
        F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("accuracy"),
    )


def autoencode(
    df: DataFrame,
    features: Sequence[str],
    hidden_size: int = 5,
    config: TrainingConfig = TrainingConfig(steps=256),
) -> DataFrame:
    """Train an autoencoder with ``hidden_size`` hidden units on the complete rows. Features must be between 0 and 1.

    Adds ``n_missing``, the network's ``reconstruction`` and ``restored`` to every row. ``restored`` is the feature
    vector with missing values imputed from the reconstruction.
    """
    model = train(
        df,
        features,
        features,
        Dense((len(features), hidden_size, len(features)), log_loss=False),
        config,
    )
    feature_vector = to_vector(features)
    n_missing = len(features) - F.size(F.array_compact(feature_vector))
    scored = nan_to_null(df, features).withColumns(
        {"n_missing": n_missing, "reconstruction": model.outputs(features)}
    )
    imputed = F.zip_with(
        feature_vector,
        "reconstruction",
        lambda actual, estimate: F.coalesce(actual, estimate),
    )
    return scored.withColumn("restored", imputed)


def lstm_predict(
    series: Ordered,
    col: str,
    lookback: int = 1,
    units: int = 10,
    config: TrainingConfig = TrainingConfig(learning_rate=0.02),
) -> DataFrame:
    """Train a single LSTM across all series to predict each value from the previous ``lookback`` values.

    Returns the rows with a full lookback window, with the lag columns ``<col>_lag<k>`` and the ``predicted`` value.
    """
    lags = range(lookback, 0, -1)
    lag_cols = [f"{col}_lag{k}" for k in lags]
    examples = stage_to_parquet(
        drop_missing(lag_features(series, col, lags).table(), [col, *lag_cols])
    )
    scaler = fit_scalers(examples, [col])[col]
    model = train(
        examples.withColumn("_target", scaler.standardized(col)),
        lag_cols,
        ["_target"],
        Lstm(units),
        config,
    )
    return examples.withColumn(
        "predicted", model.outputs(lag_cols)[0] * scaler.stddev + scaler.mean
    )
