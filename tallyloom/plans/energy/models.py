"""Clustering, anomaly detection, regression and forecasting jobs for energy load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.forecast import additive_forecast, arima_forecast, backtest
from tallyloom.models.hidden_markov import fit_hidden_states
from tallyloom.models.isolation import isolation_forest
from tallyloom.models.kmeans import assign_clusters, kmeans
from tallyloom.models.linear import bayesian_ridge, least_squares
from tallyloom.models.moments import Moments
from tallyloom.models.neural import lstm_predict
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.sampling import sample_rows
from tallyloom.plans.energy.readings import MEASUREMENT_COLUMNS
from tallyloom.plans.energy.series import REQUIRED_READING_COLUMNS, compute_daily_loads
from tallyloom.session import create_small_df
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import checkpoint_df


def _read_daily_loads(spark: SparkSession, data_dir: str) -> Ordered:
    return compute_daily_loads(
        read_table(spark, data_dir, "meter_readings", REQUIRED_READING_COLUMNS)
    )


def load_regimes(readings: DataFrame, k: int = 3, fraction: float = 0.1) -> DataFrame:
    """Fit k-means on sampled power and temperature, and return each centroid with its size and inertia on all rows."""
    sample = sample_rows(
        drop_missing(readings, MEASUREMENT_COLUMNS),
        "reading_id",
        fraction,
        never_empty=True,
    )
    centroids = kmeans(sample, MEASUREMENT_COLUMNS, k)
    clusters = assign_clusters(readings, MEASUREMENT_COLUMNS, centroids).groupBy(
        F.col("cluster").alias("cluster_no"),
        F.col("centre")[0].alias("centre_power"),
        F.col("centre")[1].alias("centre_temperature"),
    )
    return clusters.agg(
        F.count("*").alias("n_points"),
        F.sum("squared_distance").alias("squared_distance"),
    )


def energy_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings into three power and temperature regimes, fitted on a 10% sample."""
    return load_regimes(
        read_table(spark, data_dir, "meter_readings", MEASUREMENT_COLUMNS)
    )


def consumer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Segment consumers with k-means on the mean and standard deviation of their load."""
    readings = read_table(
        spark, data_dir, "meter_readings", ["consumer_id", "power_kw"]
    )
    features = {"mean_kw": F.avg("power_kw"), "stddev_kw": F.stddev_pop("power_kw")}
    profiles = checkpoint_df(
        readings.groupBy("consumer_id").agg(
            *[agg.alias(name) for name, agg in features.items()]
        )
    )
    assigned = assign_clusters(
        profiles, list(features), kmeans(profiles, list(features), k)
    )
    return assigned.selectExpr(
        *profiles.columns,
        "cluster AS segment",
        "centre[0] AS centre_mean",
        "centre[1] AS centre_stddev",
    )


def bayesian_power_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress power on temperature with Bayesian ridge, and with ordinary least squares for comparison."""
    moments = Moments.of(
        read_table(spark, data_dir, "meter_readings", MEASUREMENT_COLUMNS),
        MEASUREMENT_COLUMNS,
    )
    rows = []
    if moments.correlation(*MEASUREMENT_COLUMNS) is not None:
        ridge, *precisions = bayesian_ridge(moments, ["temperature_c"], "power_kw")
        ols = least_squares(moments, ["temperature_c"], "power_kw")
        rows.append(
            (
                moments.count,
                *ridge.weights,
                ridge.intercept,
                *precisions,
                *ols.weights,
                ols.intercept,
            )
        )
    schema = (
        "n_rows bigint, slope double, intercept double, noise_precision double, weight_precision double, "
        "ols_slope double, ols_intercept double"
    )
    return create_small_df(spark, rows, schema)


def isolation_forest_anomalies(
    spark: SparkSession, data_dir: str, contamination: float = 0.01
) -> DataFrame:
    """Flag anomalous readings with an isolation forest on power and temperature."""
    readings = read_table(
        spark, data_dir, "meter_readings", MEASUREMENT_COLUMNS
    ).select("reading_id", *MEASUREMENT_COLUMNS)
    return isolation_forest(readings, "reading_id", MEASUREMENT_COLUMNS, contamination)


def arima_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each consumer's daily load ten steps ahead with an ARIMA(5, 1, 0) model."""
    return arima_forecast(
        _read_daily_loads(spark, data_dir), "power_kw"
    ).withColumnRenamed("forecast", "forecast_kw")


def additive_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each consumer's load ten days ahead with a piecewise trend, weekly seasonality and 80% intervals."""
    forecast = additive_forecast(_read_daily_loads(spark, data_dir), "power_kw")
    return forecast.withColumnsRenamed(
        {name: f"{name}_kw" for name in ("actual", "forecast", "lower", "upper")}
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive, autoregressive and additive forecasts on each consumer's last ten days."""
    return backtest(_read_daily_loads(spark, data_dir), "power_kw")


def hidden_consumption_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each consumer's low and high consumption periods with a two-state hidden Markov model."""
    return fit_hidden_states(
        _read_daily_loads(spark, data_dir), "power_kw"
    ).withColumnRenamed("n_values", "n_days")


def lstm_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one small LSTM across all consumers to predict each day's load from the previous day's."""
    return lstm_predict(_read_daily_loads(spark, data_dir), "power_kw").selectExpr(
        "consumer_id",
        "read_date",
        "power_kw_lag1 AS previous_kw",
        "power_kw AS actual_kw",
        "predicted AS predicted_kw",
    )
