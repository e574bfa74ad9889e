"""Jobs that round-trip the readings through CSV, the format in which meters deliver them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import week_end
from tallyloom.functions.missing import sum_or_zero
from tallyloom.operators.columns import calendar_parts, downcast, eval_column
from tallyloom.operators.joins import cross_join_summaries
from tallyloom.operators.outliers import filter_above_medians
from tallyloom.operators.resampling import resample_daily
from tallyloom.operators.series import decompose, interpolate_linear
from tallyloom.plans.energy.models import load_regimes
from tallyloom.plans.energy.readings import MEASUREMENT_COLUMNS, category_totals
from tallyloom.session import run_concurrently, spread
from tallyloom.sources.files import scan_aggregate, write_csv
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput, staging

TARIFF_EXPR = "1.5 * power_kw + 0.1 * temperature_c"
DECIMATION_STEP = 3

_CSV_EXPORT_NAME = "readings_csv"


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "meter_readings"))


def _build_cache_rows(readings: DataFrame) -> DataFrame:
    """Add calendar columns and cost. The cost is computed before downcasting so it uses full-precision power."""
    enriched = eval_column(
        calendar_parts(readings, "read_at", prefix="read_"), "total_cost", TARIFF_EXPR
    )
    return downcast(enriched, {"power_kw": "float"})


def network_load(readings: DataFrame) -> DataFrame:
    """Compute daily network load with interpolated gaps, weekly means, a decimation flag and seasonal decomposition."""
    daily = resample_daily(
        readings.withColumnRenamed("power_kw", "total_kw"),
        "read_at",
        "total_kw",
        day="read_date",
    )
    measured = daily.with_columns(
        {"filled_kw": F.when(~F.col("is_empty"), F.col("total_kw"))}
    )
    decomposed = (
        decompose(interpolate_linear(measured, "filled_kw"), "filled_kw")
        .numbered("day_no")
        .table()
    )
    return decomposed.withColumn("week_end", week_end("read_date")).select(
        "read_date",
        "total_kw",
        "filled_kw",
        "week_end",
        F.avg("filled_kw").over(Window.partitionBy("week_end")).alias("week_mean"),
        (F.col("day_no") % DECIMATION_STEP == 0).alias("kept"),
        "trend",
        "seasonal",
        "residual",
    )


def _summarize_power(readings: DataFrame) -> DataFrame:
    above_medians = filter_above_medians(readings, MEASUREMENT_COLUMNS).agg(
        F.count("*").alias("n_above_medians")
    )
    return cross_join_summaries(
        readings.agg(sum_or_zero("power_kw").alias("total_kw")), above_medians
    )


def energy_load_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the readings from CSV, write reports and a cache, and return the daily network load analysis."""
    output = JobOutput(spark, "energy", out_dir)
    with staging(spark) as stage:
        # Staging the CSV in a columnar format once is cheaper than reparsing it on every pass of the reports.
        readings = stage(
            output.table(_CSV_EXPORT_NAME, _load_readings(spark, data_dir), "csv")
        )
        daily_load, *_ = run_concurrently(
            spark,
            lambda: output.table("network_load", network_load(readings)),
            lambda: output.table("category_totals", category_totals(readings)),
            lambda: output.table("readings_cache", _build_cache_rows(readings)),
            lambda: output.report("power_summary", _summarize_power(readings)),
            lambda: output.report("load_regimes", load_regimes(readings)),
        )
    if not daily_load.filter("filled_kw IS NULL").isEmpty():
        raise ValueError("the daily load still has gaps after filling")
    return daily_load


def energy_cache_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the readings from CSV into an enriched, downcast Parquet cache, and return the cache."""
    output = JobOutput(spark, "energy", out_dir)
    return output.table(
        "readings_cache",
        _build_cache_rows(
            output.table(_CSV_EXPORT_NAME, _load_readings(spark, data_dir), "csv")
        ),
    )


def csv_scan_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the readings as CSV, then read them back with schema inference to compute total and mean power."""
    export_path = JobOutput(spark, "energy", out_dir).path(_CSV_EXPORT_NAME)
    write_csv(_load_readings(spark, data_dir), export_path)
    return scan_aggregate(spark, export_path, "power_kw").withColumnsRenamed(
        {"total": "total_kw", "mean": "mean_kw"}
    )
