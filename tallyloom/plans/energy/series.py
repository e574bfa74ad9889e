"""Per-consumer time series jobs on meter readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import synthetic
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.resampling import daily_means, resample_daily, resample_weekly
from tallyloom.operators.series import (
    autocorrelation,
    change_points,
    cusum,
    decimate,
    decompose,
    fill_gaps,
    lag_features,
    rolling_mean,
)
from tallyloom.operators.signals import ar_filter
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput

REQUIRED_READING_COLUMNS = ["consumer_id", "read_at", "power_kw"]


def _load_reading_series(
    spark: SparkSession, data_dir: str, required_cols: Sequence[str]
) -> Ordered:
    """Load deduplicated readings in time order per consumer. The data may be skewed toward one large site."""
    readings = read_table(spark, data_dir, "meter_readings", required_cols).select(
        "reading_id", *REQUIRED_READING_COLUMNS
    )
    return Ordered.long(readings, ["read_at", "reading_id"], ["consumer_id"]).distinct()


def _load_daily_totals(spark: SparkSession, data_dir: str) -> Ordered:
    readings = read_table(
        spark, data_dir, "meter_readings", REQUIRED_READING_COLUMNS
    ).withColumnRenamed("power_kw", "total_kw")
    return resample_daily(readings, "read_at", "total_kw", ["consumer_id"], "read_date")


def compute_daily_loads(readings: DataFrame) -> Ordered:
    """Return each consumer's mean ``power_kw`` per ``read_date``."""
    return daily_means(readings, "read_at", ["power_kw"], ["consumer_id"], "read_date")


def weekly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each consumer's readings to daily sums, then to weekly means."""
    return resample_weekly(
        _load_daily_totals(spark, data_dir), "total_kw"
    ).withColumnRenamed("mean", "mean_daily_kw")


def consumer_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily load into trend, weekly seasonality and residual for consumers with at least two weeks of data."""
    return (
        decompose(_load_daily_totals(spark, data_dir).drop("is_empty"), "total_kw")
        .table()
        .filter("seasonal IS NOT NULL")
    )


def fill_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing power readings by forward fill, backward fill and linear interpolation."""
    series = _load_reading_series(spark, data_dir, ["consumer_id", "read_at"])
    return fill_gaps(
        series, "power_kw", "forward_kw", "backward_kw", "linear_kw"
    ).table()


def decimate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each consumer's series to every third reading."""
    decimated = decimate(
        _load_reading_series(spark, data_dir, ["consumer_id", "read_at"]),
        3,
        "series_position",
    ).table()
    return decimated.select(
        "reading_id", "consumer_id", "series_position", "read_at", "power_kw"
    )


def power_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag-1 autocorrelation of each consumer's power readings."""
    return autocorrelation(
        _load_reading_series(spark, data_dir, REQUIRED_READING_COLUMNS), "power_kw"
    )


def power_ar_filter(
    spark: SparkSession, data_dir: str, alpha: float = 0.8
) -> DataFrame:
    """Apply a first-order autoregressive filter to each consumer's readings."""
    return ar_filter(
        _load_reading_series(spark, data_dir, REQUIRED_READING_COLUMNS),
        "power_kw",
        "filtered",
        alpha,
    ).table()


def synth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic measurements, one of them autocorrelated, at the real reading timestamps for load testing."""
    timestamps = _load_reading_series(spark, data_dir, ["consumer_id", "read_at"]).drop(
        "power_kw"
    )
    return synthetic.synth_readings(timestamps, "reading_id")


def daily_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's daily load with a seven-row rolling mean and lags of one and seven rows."""
    loads = compute_daily_loads(
        read_table(spark, data_dir, "meter_readings", REQUIRED_READING_COLUMNS)
    )
    return lag_features(
        rolling_mean(loads, "power_kw", "rolling_kw"), "power_kw", (1, 7)
    ).table()


def cusum_change_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each consumer's CUSUM curve, and return the change point in its mean daily load."""
    curves = cusum(
        compute_daily_loads(
            read_table(spark, data_dir, "meter_readings", REQUIRED_READING_COLUMNS)
        ),
        "power_kw",
    )
    stored_curves = curves.over(
        JobOutput(spark, "cusum", out_dir).table("cusum_curves", curves.table())
    )
    changes = change_points(stored_curves, "power_kw").withColumn(
        "n_values", F.col("n_values").cast("int")
    )
    return changes.withColumnsRenamed(
        {"n_values": "n_days", "read_date": "change_date", "peak": "peak_cusum"}
    )
