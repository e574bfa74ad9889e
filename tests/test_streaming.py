"""Streaming output must not depend on micro-batch size, failures or late-arriving files."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyloom.plans.energy.readings import MEASUREMENT_COLUMNS
from tallyloom.sources import filesystem
from tallyloom.sources.tables import read_table
from tallyloom.streaming import jobs
from tallyloom.streaming.feeds import run_available_now, stream_table
from tallyloom.streaming.sinks import AppendOnlyTable, UpsertTable
from tallyloom.streaming.sql import DAILY_TOTALS, DISTINCT_DEMAND, FIRST_ORDERS, SPIKES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_pandas,
    load,
    table_to_rows,
    run_sql,
    write_table,
)

STREAMS = {
    "demand": (jobs.stream_energy_demand, DISTINCT_DEMAND, "meter_readings"),
    "daily_totals": (jobs.stream_daily_totals, DAILY_TOTALS, "meter_readings"),
    "first_orders": (jobs.stream_first_orders, FIRST_ORDERS, "retail_orders"),
}


def write_stream_input(data_dir, table, rows, file_name):
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    write_table(table_dir, table, rows, file=file_name)
    return str(data_dir)


def get_parquet_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def inject_failure_after_batch(monkeypatch, failing_batch_id):
    """Fail after a batch is written to the sink but before Spark commits it, so it is replayed on restart."""

    def with_failure(write):
        def write_then_fail(table, batch_df, batch_id):
            write(table, batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise RuntimeError("planned crash")

        return write_then_fail

    for sink_cls in (AppendOnlyTable, UpsertTable):
        monkeypatch.setattr(sink_cls, "write", with_failure(sink_cls.write))


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, monkeypatch, name):
    job, sql, _ = STREAMS[name]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        inject_failure_after_batch(patch, 1)
        job(spark, awkward_dir, str(tmp_path), batches=4)
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path), batches=2), awkward_dir, sql
    )


def test_failure_before_commit_rename_loses_no_data(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_rename = filesystem.rename

    def rename_failing_on_second_batch(session, source, target):
        if target.endswith("batches-1-1"):
            raise RuntimeError("planned crash")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(filesystem, "rename", rename_failing_on_second_batch)
        jobs.stream_daily_totals(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        jobs.stream_daily_totals(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        DAILY_TOTALS,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_late_files_are_ingested_when_source_dir_starts_with_one_file(
    spark, awkward_dir, tmp_path, name
):
    job, sql, table = STREAMS[name]
    rows = table_to_rows(read_table(spark, awkward_dir, table))
    out_dir = tmp_path / "out"
    job(spark, write_stream_input(tmp_path, table, rows[1::2], "early"), str(out_dir))
    assert_matches_sql(
        job(
            spark, write_stream_input(tmp_path, table, rows[::2], "late"), str(out_dir)
        ),
        awkward_dir,
        sql,
    )
    assert not (out_dir / "arrivals").exists()


def test_alerts_for_late_file_reuse_existing_baseline(spark, awkward_dir, tmp_path):
    rows = table_to_rows(read_table(spark, awkward_dir, "magnetic_lines"))
    out_dir = str(tmp_path / "out")
    jobs.stream_magnetic_spikes(
        spark, write_stream_input(tmp_path, "magnetic_lines", rows, "early"), out_dir
    )
    late_rows = [(99, 2, "1e-1,900,0,0,Induction Hob")]
    alerts_df = jobs.stream_magnetic_spikes(
        spark,
        write_stream_input(tmp_path, "magnetic_lines", late_rows, "late"),
        out_dir,
    )
    initial_alerts = table_to_rows(run_sql(awkward_dir, SPIKES))
    assert_rows_equal(
        alerts_df,
        [
            *initial_alerts,
            (99, 2, *next(row[2:] for row in initial_alerts if row[4] == 900)),
        ],
    )


def test_replaying_modified_source_file_raises(spark, tmp_path):
    spool_dir = str(tmp_path / "spool")
    lines = [(1, line_no, "line") for line_no in range(50)]
    stream_table(
        spark,
        write_table(tmp_path, "magnetic_lines", lines[:1]),
        "magnetic_lines",
        3,
        spool_dir,
    )
    with pytest.raises(ValueError, match="no longer the file"):
        stream_table(
            spark,
            write_table(tmp_path, "magnetic_lines", lines),
            "magnetic_lines",
            3,
            spool_dir,
        )


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    for i in range(4):
        write_stream_input(tmp_path, "magnetic_lines", [(i, 1, "line")], f"part-{i}")
    stream_df = stream_table(
        spark,
        str(tmp_path),
        "magnetic_lines",
        1,
        str(tmp_path / "spool"),
        batch_bytes=100,
    )
    batch_sizes = []
    run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ),
        str(tmp_path / "state"),
    )
    assert batch_sizes == [1, 1, 1, 1]


def test_small_batch_is_written_incrementally_without_rewriting_existing_files(
    spark, tmp_path
):
    large_df = spark.range(5000)
    small_df = spark.range(4998, 5003)
    append_table = AppendOnlyTable(
        str(tmp_path / "appended"), large_df.schema, "id", ids_per_block=500
    )
    upsert_table = UpsertTable(
        str(tmp_path / "merged"), large_df.schema, lambda df: df.distinct()
    )
    for table, n_written in ((append_table, 3), (upsert_table, 5)):
        table.write(large_df, 0)
        mtimes_before = get_parquet_mtimes(tmp_path)
        table.write(small_df, 1)
        mtimes_after = get_parquet_mtimes(tmp_path)
        assert mtimes_before.items() <= mtimes_after.items()
        assert (
            spark.read.parquet(
                *map(str, mtimes_after.keys() - mtimes_before.keys())
            ).count()
            == n_written
        )
        assert_rows_equal(table.read(spark), list(zip(range(5003))))


def test_compaction_merges_batch_dirs_without_double_counting(spark, tmp_path):
    batch_df = spark.range(2, numPartitions=1).selectExpr("id", "1L AS n")
    table = UpsertTable(
        str(tmp_path),
        batch_df.schema,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        fan_in=2,
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.write(batch_df, batch_id)
    assert_rows_equal(table.read(spark), [(0, 7), (1, 7)])
    active_dirs = {
        path.name
        for path in tmp_path.iterdir()
        if str(path) not in table.superseded(spark)
    }
    assert active_dirs == {"batches-0-3", "batches-4-5", "batches-6-6"}


def test_readings_are_scored_once_by_model_trained_on_history(
    spark, sample_dir, tmp_path
):
    actual = to_sorted_pandas(
        jobs.stream_reading_anomalies(spark, sample_dir, str(tmp_path)), "reading_id"
    )
    readings = load(sample_dir, "meter_readings").dropna(subset=MEASUREMENT_COLUMNS)
    readings = readings.drop_duplicates().sort_values("reading_id")
    assert list(actual.reading_id) == list(readings.reading_id)
    assert list(actual.in_history) == list(readings.read_at < jobs.HISTORY_END)
    history = actual[actual.in_history]
    assert list(set(actual.threshold)) == [
        pytest.approx(history.anomaly_score.quantile(0.99))
    ]
    assert list(actual.is_anomaly) == list(actual.anomaly_score > actual.threshold)
    features = history[MEASUREMENT_COLUMNS]
    distances = np.linalg.norm((features - features.mean()) / features.std(), axis=1)
    assert (
        distances[history.is_anomaly].mean() > 2 * distances[~history.is_anomaly].mean()
    )

    all_readings_df = read_table(spark, sample_dir, "meter_readings").distinct()
    jobs.train_anomaly_model(
        all_readings_df.where("year(read_at) < 2026"), str(tmp_path / "again")
    )
    batch_scores = to_sorted_pandas(
        jobs.score_readings(all_readings_df, str(tmp_path / "again")), "reading_id"
    )
    assert batch_scores.equals(actual)


def test_single_historical_reading_yields_null_scores(spark, tmp_path):
    rows = [(1, np.datetime64("2025-12-31", "us"), 1, 2.0, 3.0, None)] * 2 + [
        (2, None, 1, 9.0, 9.0, None)
    ]
    actual = jobs.stream_reading_anomalies(
        spark, write_table(tmp_path, "meter_readings", rows)
    )
    assert_rows_equal(
        actual,
        [
            (1, 2.0, 3.0, True, None, None, False),
            (2, 9.0, 9.0, False, None, None, False),
        ],
    )
