"""Meter reading reports that do not depend on row order within a consumer's time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import formulas
from tallyloom.functions.dates import year_month
from tallyloom.operators import aggregates
from tallyloom.operators.outliers import (
    filter_above_medians,
    approx_box_stats,
    iqr_outliers,
)
from tallyloom.operators.ranking import block_means, add_sort_position
from tallyloom.operators.sampling import sample_rows
from tallyloom.sources.tables import read_table

MEASUREMENT_COLUMNS = ["power_kw", "temperature_c"]
STORM_DATE = datetime(2026, 1, 15)
EFFICIENCY_FACTOR = 0.9


def compute_demand(readings: DataFrame) -> DataFrame:
    """Return each reading's identifying columns and weather-adjusted ``demand_kw``."""
    demand = formulas.energy_demand(*MEASUREMENT_COLUMNS)
    return readings.select(
        "reading_id", "read_at", "consumer_id", demand.alias("demand_kw")
    )


def category_totals(readings: DataFrame) -> DataFrame:
    """Aggregate reading count and total power by year, month and category."""
    totals = aggregates.calendar_totals(
        readings, "read_at", ["category"], "power_kw", prefix="read_"
    )
    return totals.withColumnsRenamed({"n_rows": "n_readings", "power_kw": "total_kw"})


def energy_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather-adjusted demand for each reading."""
    return compute_demand(read_table(spark, data_dir, "meter_readings"))


def monthly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum power by year, month and consumer category."""
    return category_totals(read_table(spark, data_dir, "meter_readings"))


def readings_above_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the readings that are above the median in both power and temperature."""
    return filter_above_medians(
        read_table(spark, data_dir, "meter_readings"), MEASUREMENT_COLUMNS
    )


def power_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose power is outside the global IQR fences."""
    flagged = iqr_outliers(
        read_table(spark, data_dir, "meter_readings", ["power_kw"]), "power_kw"
    )
    columns = [
        "reading_id",
        "read_at",
        "consumer_id",
        "power_kw",
        "lower_fence",
        "upper_fence",
    ]
    return flagged.filter("is_outlier").select(*columns)


def approx_power_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's power quartiles in one pass, and count the readings outside the IQR fences."""
    box_stats = approx_box_stats(
        read_table(spark, data_dir, "meter_readings", ["power_kw"]),
        ["category"],
        "power_kw",
    )
    return box_stats.select(
        "category",
        "n_values",
        "q1",
        "q2",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_outliers",
    )


def power_sort_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a global row number ordered by power, e.g. for a load duration curve."""
    readings = read_table(spark, data_dir, "meter_readings", ["power_kw"]).select(
        "reading_id", "power_kw"
    )
    ranked = add_sort_position(
        readings, ["power_kw", "reading_id"], "sort_position", start=1
    )
    return ranked.select("sort_position", "reading_id", "power_kw")


def chunk_efficiency(
    spark: SparkSession, data_dir: str, n_chunks: int = 8
) -> DataFrame:
    """Split the readings into equal consecutive chunks, and scale each chunk's mean power by ``EFFICIENCY_FACTOR``."""
    chunks = block_means(
        read_table(spark, data_dir, "meter_readings"),
        "power_kw",
        "reading_id",
        n_chunks,
    )
    scaled = chunks.withColumn("mean", F.col("mean") * EFFICIENCY_FACTOR)
    return scaled.toDF(
        "chunk_no", "n_rows", "first_reading_id", "last_reading_id", "efficiency"
    )


def balance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load shift each metered node needs to reach an evenly distributed load."""
    readings = read_table(spark, data_dir, "meter_readings", ["power_kw"])
    loads = aggregates.balance_load(readings, "consumer_id", "power_kw")
    return loads.toDF("consumer_id", "load_kw", "target_kw", "shift_kw")


def event_impact(
    spark: SparkSession, data_dir: str, at: datetime = STORM_DATE
) -> DataFrame:
    """Compare each consumer's mean load before and after an extreme event."""
    readings = read_table(spark, data_dir, "meter_readings", ["power_kw"])
    impact = aggregates.event_impact(
        readings, "read_at", "power_kw", at, ["consumer_id"]
    )
    return impact.withColumnRenamed("change", "change_kw")


def daily_energy_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each consumer's daily energy use from its power samples."""
    readings = read_table(spark, data_dir, "meter_readings", ["power_kw"]).withColumn(
        "read_date", F.to_date("read_at")
    )
    energy = aggregates.sampled_integral(
        readings, "power_kw", ["consumer_id", "read_date"], span=24.0
    )
    return energy.withColumnRenamed("integral", "energy_kwh")


def district_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly weather-adjusted demand of each district, and its share of that month's demand.

    Readings are pre-aggregated by consumer and month so that high-volume meters do not skew the join.
    """
    readings = compute_demand(
        read_table(spark, data_dir, "meter_readings", ["read_at", *MEASUREMENT_COLUMNS])
    )
    monthly = readings.groupBy(
        "consumer_id", F.trunc(F.to_date("read_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("n"),
        F.sum("demand_kw").alias("total"),
        F.max("demand_kw").alias("peak"),
    )
    consumers = read_table(spark, data_dir, "consumers").selectExpr(
        "consumer_id", "district", "true AS registered"
    )
    joined = monthly.join(consumers, "consumer_id", "left")
    district_totals = joined.groupBy(
        "district", year_month("month").alias("year_month")
    ).agg(
        F.sum("n").alias("n_readings"),
        F.sum(F.expr("if(registered, 0, n)")).alias("n_unmatched"),
        F.count("consumer_id").alias("n_consumers"),
        F.sum("total").alias("total_demand"),
        F.max("peak").alias("peak_demand"),
    )
    return aggregates.add_percent_of_total(
        district_totals, "total_demand", "month_percent", within=["year_month"]
    )


def sample_readings(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a reproducible, deduplicated random sample of the readings."""
    return sample_rows(
        read_table(spark, data_dir, "meter_readings"), "reading_id", fraction
    ).distinct()
