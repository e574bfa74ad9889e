"""Streaming jobs. Each processes all available data from an input table and returns its output table.

Rerun a job with the same ``out_dir`` to resume from its checkpoint or to ingest newly arrived files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_date_strict
from tallyloom.functions.formulas import line_total
from tallyloom.functions.text import normalize_label
from tallyloom.models.isolation import IsolationForest
from tallyloom.operators.cleaning import dedup_first, reconcile
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.scaling import read_scaler_stats, compute_scaler_stats
from tallyloom.plans.energy.readings import MEASUREMENT_COLUMNS, compute_demand
from tallyloom.plans.energy.series import REQUIRED_READING_COLUMNS
from tallyloom.plans.magnetic.recordings import (
    parse_lines,
    filter_samples,
    score_samples,
)
from tallyloom.sources.files import create_if_absent, load_or_create, read_parquet
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput
from tallyloom.streaming.feeds import run_available_now, stream_table
from tallyloom.streaming.sinks import AppendOnlyTable, UpsertTable

# Readings before this timestamp are the training data for the anomaly model.
HISTORY_END = "2026-01-01 00:00:00"


def _read_input_stream(
    output: JobOutput, data_dir: str, table_name: str, batches: int
) -> DataFrame:
    return stream_table(
        output.spark,
        data_dir,
        table_name,
        batches,
        spool=output.path(f"arrivals/{table_name}"),
    )


def stream_energy_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Append the weather-adjusted demand for each incoming reading to the output table exactly once."""
    output = JobOutput(spark, "stream", out_dir)
    demand = compute_demand(
        _read_input_stream(output, data_dir, "meter_readings", batches)
    )
    table = AppendOnlyTable(output.path("demand"), demand.schema, "reading_id")
    run_available_now(
        demand.writeStream.foreachBatch(table.write), output.path("checkpoints/demand")
    )
    return table.read(spark)


def _to_daily_rows(readings: DataFrame) -> DataFrame:
    return drop_missing(readings, REQUIRED_READING_COLUMNS).selectExpr(
        "consumer_id",
        "date(read_at) AS read_date",
        "1L AS n_readings",
        "power_kw AS total_kw",
        "power_kw AS peak_kw",
    )


def _aggregate_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("consumer_id", "read_date").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("total_kw").alias("total_kw"),
        F.max("peak_kw").alias("peak_kw"),
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally upsert daily power totals per consumer, with no cutoff for late-arriving readings."""
    output = JobOutput(spark, "stream", out_dir)
    daily_rows = _to_daily_rows(
        _read_input_stream(output, data_dir, "meter_readings", batches)
    )
    table = UpsertTable(
        output.path("daily_totals"), daily_rows.schema, _aggregate_daily_totals
    )
    run_available_now(
        daily_rows.writeStream.foreachBatch(table.write),
        output.path("checkpoints/daily_totals"),
    )
    return table.read(spark)


def _validate_orders(orders: DataFrame) -> DataFrame:
    normalized_columns = {
        "order_date": parse_date_strict("order_date"),
        "city": normalize_label("city"),
        "product": normalize_label("product"),
    }
    reconciled = reconcile(
        orders.withColumns(normalized_columns),
        "total",
        line_total("quantity", "price", "discount"),
    )
    return reconciled.select(
        "order_id", "row_id", *normalized_columns, "total", "total_was_wrong"
    )


def stream_first_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Clean orders and deduplicate by ``order_id``, keeping the lowest ``row_id`` regardless of arrival order."""
    output = JobOutput(spark, "stream", out_dir)
    orders = _validate_orders(
        _read_input_stream(output, data_dir, "retail_orders", batches)
    )
    table = UpsertTable(
        output.path("first_orders"),
        orders.schema,
        lambda df: dedup_first(df, ["order_id"], ["row_id"]),
    )
    run_available_now(
        orders.writeStream.foreachBatch(table.write),
        output.path("checkpoints/first_orders"),
    )
    return table.read(spark)


def stream_magnetic_spikes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Append an alert for each magnetic spike in incoming recordings, using a baseline computed once and persisted."""
    output = JobOutput(spark, "stream", out_dir)
    lines = read_table(spark, data_dir, "magnetic_lines")
    baseline = load_or_create(
        spark,
        output.path("magnetic_baseline"),
        lambda: compute_scaler_stats(filter_samples(parse_lines(lines)), ["magnitude"]),
    )
    sample_stream = filter_samples(
        parse_lines(_read_input_stream(output, data_dir, "magnetic_lines", batches))
    )
    alerts = (
        score_samples(sample_stream, read_scaler_stats(baseline)["magnitude"])
        .filter("is_spike")
        .drop("is_spike")
    )
    alerts_path = output.path("magnetic_alerts")
    run_available_now(
        alerts.writeStream.format("parquet").option("path", alerts_path),
        output.path("checkpoints/magnetic_alerts"),
    )
    return read_parquet(spark, alerts_path, alerts.schema)


def _is_historical() -> Column:
    return F.coalesce(
        F.col("read_at") < F.lit(HISTORY_END).cast("timestamp_ntz"), F.lit(False)
    )


def train_anomaly_model(readings: DataFrame, model_dir: str) -> None:
    """Fit an isolation forest on historical readings and save it with its threshold.

    Training is skipped if ``model_dir`` already contains a model.
    """
    history = readings.filter(_is_historical())
    create_if_absent(
        readings.sparkSession,
        model_dir,
        lambda path: IsolationForest.fit(
            history, "reading_id", MEASUREMENT_COLUMNS
        ).save(readings.sparkSession, path),
    )


def score_readings(readings: DataFrame, model_dir: str) -> DataFrame:
    """Score a batch or streaming DataFrame of readings with the saved model."""
    model = IsolationForest.load(readings.sparkSession, model_dir)
    scored = model.judge(
        readings.select(
            "reading_id", *MEASUREMENT_COLUMNS, _is_historical().alias("in_history")
        )
    )
    threshold = F.lit(model.threshold).cast("double").alias("threshold")
    return scored.select(
        "reading_id",
        *MEASUREMENT_COLUMNS,
        "in_history",
        "anomaly_score",
        threshold,
        "is_anomaly",
    )


def stream_reading_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Score each incoming reading exactly once with a saved isolation forest pretrained on historical readings."""
    output = JobOutput(spark, "stream", out_dir)
    train_anomaly_model(
        read_table(spark, data_dir, "meter_readings", MEASUREMENT_COLUMNS),
        output.path("anomaly_model"),
    )
    scored = score_readings(
        _read_input_stream(output, data_dir, "meter_readings", batches),
        output.path("anomaly_model"),
    )
    table = AppendOnlyTable(output.path("scored_readings"), scored.schema, "reading_id")
    run_available_now(
        scored.writeStream.foreachBatch(table.write),
        output.path("checkpoints/scored_readings"),
    )
    return table.read(spark)
