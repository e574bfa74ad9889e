"""Magnetometer jobs, including the summary tables behind the box plot, line chart and heatmap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import layout_grid
from tallyloom.operators.columns import update_where
from tallyloom.operators.outliers import anomaly_timeline, box_stats
from tallyloom.operators.ranking import top_n_rows
from tallyloom.operators.synthetic import synth_field
from tallyloom.plans.magnetic.recordings import (
    AXIS_COLUMNS,
    parse_samples_by_header,
    parse_lines,
    filter_samples,
    score_samples,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.files import load_or_create
from tallyloom.sources.headed import read_files_with_headers
from tallyloom.sources.tables import SCHEMAS, read_table
from tallyloom.sources.workspace import JobOutput, stage_to_parquet

# Floor plan grid position of each measurement location, as (row, column).
FLOOR_PLAN = {
    "Nursery": (0, 0),
    "Lounge": (0, 1),
    "Router Shelf": (0, 2),
    "Induction Hob": (1, 1),
    "Transformer Yard": (2, 2),
}

# Typical field strength per location, as (mean, standard deviation, spike probability). Strengths are in microtesla.
FIELD_LEVELS = {
    "Nursery": (45.0, 5.0, 0.0),
    "Lounge": (45.0, 5.0, 0.0),
    "Router Shelf": (80.0, 15.0, 0.0),
    "Induction Hob": (150.0, 30.0, 0.025),
    "Transformer Yard": (120.0, 20.0, 0.0),
}


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_samples(
        parse_lines(read_table(spark, data_dir, "magnetic_lines", ["raw_line"]))
    )


def _build_box_stats(samples: DataFrame) -> DataFrame:
    columns = [
        "place",
        "n_values AS n_samples",
        "q1",
        "q2",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    ]
    return box_stats(samples, ["place"], "magnitude").selectExpr(*columns)


def _build_timeline(scored: DataFrame) -> DataFrame:
    timeline = anomaly_timeline(scored, "time_s", ["place"], "magnitude", "is_spike")
    return timeline.toDF(
        "place", "time_s", "n_samples", "mean_magnitude", "n_spikes", "peak_spike"
    )


def _build_heatmap(samples: DataFrame) -> DataFrame:
    grid = layout_grid(samples, "place", "magnitude", FLOOR_PLAN)
    return grid.withColumnsRenamed({"n_values": "n_samples", "mean": "mean_magnitude"})


def magnetic_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all samples, flag spikes, quarantine malformed lines and write the three summary tables.

    The job reads from its ``input`` directory, which is populated from ``data_dir`` only if it does not exist.
    """
    output = JobOutput(spark, "magnetic", out_dir)
    lines = load_or_create(
        spark,
        output.path("input"),
        lambda: read_table(spark, data_dir, "magnetic_lines"),
        SCHEMAS["magnetic_lines"],
    )
    parsed = stage_to_parquet(
        update_where(
            parse_lines(lines), F.col("kind") == "sample", "raw_line", None
        ).drop(*AXIS_COLUMNS)
    )
    samples = filter_samples(parsed)
    scored = score_samples(samples)
    counts = scored.agg(
        F.count("*").alias("n_samples"), F.count_if("is_spike").alias("n_spikes")
    )
    run_concurrently(
        spark,
        lambda: output.table(
            "quarantine", parsed.filter("kind = 'quarantined'").select(*lines.columns)
        ),
        lambda: output.table("box_stats", _build_box_stats(samples)),
        lambda: output.table("timeline", _build_timeline(scored)),
        lambda: output.table("heatmap", _build_heatmap(samples)),
        lambda: output.report("spike_count", counts),
        lambda: output.report(
            "first_spikes",
            top_n_rows(scored.filter("is_spike"), ["file_id", "line_no"], 5),
        ),
    )
    return scored


def import_recordings(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of CSV recordings with differing headers into one table of scored samples.

    Lines whose field count does not match the header are written to the ``quarantined_lines`` table.
    """
    output, (_, lines) = JobOutput(spark, "magnetic", out_dir), read_files_with_headers(
        spark, source_dir
    )
    matches_header = F.size("fields") == F.size("names")
    scored = output.table(
        "imported_samples",
        score_samples(parse_samples_by_header(lines.filter(matches_header))),
    )
    run_concurrently(
        spark,
        lambda: output.table(
            "quarantined_lines", lines.filter(~matches_header).select("file", "line")
        ),
        lambda: output.report(
            "spike_count", scored.agg(F.count_if("is_spike").alias("n_spikes"))
        ),
        lambda: output.report(
            "first_spikes",
            top_n_rows(scored.filter("is_spike"), ["file_id", "line_no"], 5),
        ),
    )
    return scored


def magnetic_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of field strength per location."""
    return _build_box_stats(
        stage_to_parquet(_load_samples(spark, data_dir).select("place", "magnitude"))
    )


def magnetic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a time series of mean field strength and spikes per location."""
    return _build_timeline(score_samples(_load_samples(spark, data_dir)))


def magnetic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location's mean field strength onto the 3x3 floor plan grid."""
    return _build_heatmap(_load_samples(spark, data_dir))


def synth_magnetic_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic reading for each floor plan sample, with injected spikes for testing alert rules."""
    floor_plan_samples = (
        _load_samples(spark, data_dir)
        .filter(F.col("place").isin(list(FIELD_LEVELS)))
        .drop("magnitude")
    )
    return synth_field(
        floor_plan_samples, F.struct("file_id", "line_no"), "place", FIELD_LEVELS
    )
