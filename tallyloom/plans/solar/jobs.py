"""Jobs on each plant's daily time series. Multiple readings for the same day are averaged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import downcast, update_where
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.resampling import fill_missing_dates, daily_means
from tallyloom.operators.signals import cross_correlate, haar_wavelet
from tallyloom.operators.splines import interpolate_spline, resample_uniform
from tallyloom.sources.tables import read_table


def _load_daily_plant_means(spark: SparkSession, data_dir: str, *cols: str) -> Ordered:
    return daily_means(
        read_table(spark, data_dir, "solar_days", cols),
        "obs_date",
        cols,
        ["plant_id"],
        "obs_date",
    )


def solar_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate irradiance and output at every lag to find the delay between them for each plant."""
    return cross_correlate(
        _load_daily_plant_means(spark, data_dir, "irradiance", "output_kwh"),
        "irradiance",
        "output_kwh",
    )


def solar_haar_wavelet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each plant's output into Haar approximation coefficients and two levels of detail coefficients."""
    return downcast(
        haar_wavelet(
            _load_daily_plant_means(spark, data_dir, "output_kwh"), "output_kwh"
        ),
        {"coefficient_no": "int"},
    )


def solar_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each plant's irregular output to 50 evenly spaced points by linear and cubic spline interpolation."""
    resampled = resample_uniform(
        _load_daily_plant_means(spark, data_dir, "output_kwh"), "output_kwh"
    )
    return resampled.withColumnsRenamed(
        {"offset": "day_offset", "linear": "linear_kwh", "cubic": "cubic_kwh"}
    )


def solar_spline_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing daily output between each plant's first and last observation using spline interpolation.

    Observed values are unchanged. Interpolated values are flagged with ``was_filled`` and clipped at zero.
    """
    filled = interpolate_spline(
        fill_missing_dates(_load_daily_plant_means(spark, data_dir, "output_kwh")),
        "output_kwh",
    )
    return update_where(
        filled, F.expr("was_filled AND output_kwh < 0"), "output_kwh", 0.0
    )
