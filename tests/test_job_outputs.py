"""Test the side outputs of end-to-end jobs and the command-line entry point."""

import json

import pytest

from tallyloom.__main__ import main
from tallyloom.plans.energy import sql as energy_sql
from tallyloom.plans.energy.analysis import energy_cache_build, energy_load_analysis
from tallyloom.plans.energy.series import cusum_change_points
from tallyloom.plans.exchange.jobs import merge_three_sources
from tallyloom.plans.exchange.sql import MERGED_SOURCES
from tallyloom.plans.magnetic import sql as magnetic_sql
from tallyloom.plans.magnetic.jobs import magnetic_survey
from tallyloom.plans.register.jobs import one_hot_categories
from tallyloom.plans.retail import sql as retail_sql
from tallyloom.plans.retail.cleaning import orders_clean_table
from tallyloom.plans.retail.reports import orders_sales_report
from tallyloom.plans.reviews.jobs import word_frequencies
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    load,
    run_sql,
    write_table,
)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def reported(tmp_path):
    return lambda name: json.loads((tmp_path / f"{name}.json").read_text())


def test_cleaning_overwrites_table_and_writes_quality_reports(
    spark, sample_dir, awkward_dir, tmp_path, stored, reported
):
    for data_dir in (sample_dir, awkward_dir):
        orders_clean_table(spark, data_dir, str(tmp_path))
    assert_matches_sql(stored("clean_orders"), awkward_dir, retail_sql.CLEAN_ORDERS)
    missing_values = [tuple(row.values()) for row in reported("missing_values")]
    assert_rows_equal(run_sql(awkward_dir, retail_sql.MISSING_VALUES), missing_values)
    (validation,), (audit,) = (
        reported("validation"),
        run_sql(awkward_dir, retail_sql.CLEANING_AUDIT).to_pylist(),
    )
    assert validation.pop("invalid_ratings") > 0
    assert validation == pytest.approx({name: audit[name] for name in validation})


def test_sales_totals_reconcile_with_clean_orders(spark, awkward_dir, tmp_path, stored):
    orders_sales_report(spark, awkward_dir, str(tmp_path))
    clean_orders = run_sql(awkward_dir, retail_sql.CLEAN_ORDERS).to_pandas()
    group_keys_by_table = {
        "product_revenue": ["product"],
        "daily_revenue": ["order_date"],
        "city_month_revenue": ["city", "order_date"],
    }
    for table_name, group_keys in group_keys_by_table.items():
        amounts = stored(table_name).toPandas().filter(regex=r"^(revenue|m\d\d)$")
        assert amounts.sum().sum() == pytest.approx(
            clean_orders.dropna(subset=group_keys).total.sum()
        )


def test_energy_analysis_writes_reports_and_overwrites_cache(
    spark, sample_dir, awkward_dir, tmp_path, stored, reported
):
    energy_cache_build(spark, sample_dir, str(tmp_path))
    energy_load_analysis(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(stored("readings_cache"), awkward_dir, energy_sql.CACHE_ROWS)
    assert_matches_sql(
        stored("category_totals"), awkward_dir, energy_sql.CATEGORY_TOTALS
    )
    total_kw = load(awkward_dir, "meter_readings").power_kw.sum()
    n_above_medians = len(run_sql(awkward_dir, energy_sql.ABOVE_MEDIANS))
    assert reported("power_summary") == [
        {"total_kw": pytest.approx(total_kw), "n_above_medians": n_above_medians}
    ]
    assert len(reported("load_regimes")) == 3


def test_magnetic_survey_reconciles_line_counts_and_reuses_stored_input(
    spark, sample_dir, awkward_dir, tmp_path, stored, reported
):
    magnetic_survey(spark, awkward_dir, str(tmp_path))
    scored_df = magnetic_survey(spark, sample_dir, str(tmp_path))
    assert_matches_sql(scored_df, awkward_dir, magnetic_sql.SCORED_SAMPLES)
    assert_matches_sql(stored("box_stats"), awkward_dir, magnetic_sql.BOX_STATS)
    assert_matches_sql(stored("timeline"), awkward_dir, magnetic_sql.TIMELINE)
    assert_matches_sql(stored("heatmap"), awkward_dir, magnetic_sql.HEATMAP)

    lines = load(awkward_dir, "magnetic_lines")
    assert scored_df.count() + stored(
        "quarantine"
    ).count() + lines.raw_line.str.startswith("time_s").sum() == len(lines)
    spikes = sorted(
        (row.file_id, row.line_no) for row in scored_df.where("is_spike").collect()
    )
    assert reported("spike_count")[0]["n_spikes"] == len(spikes)
    assert [
        (row["file_id"], row["line_no"]) for row in reported("first_spikes")
    ] == spikes[:5]


def test_all_cusum_curves_are_written_and_end_at_zero(
    spark, awkward_dir, tmp_path, stored
):
    cusum_change_points(spark, awkward_dir, str(tmp_path))
    curves = stored("cusum_curves").toPandas().sort_values("read_date")
    assert len(curves) == len(run_sql(awkward_dir, energy_sql.DAILY_ENERGY))
    assert curves.groupby("consumer_id").cusum.last().abs().max() < 1e-9


def test_one_hot_output_replaces_category_with_indicator_columns(
    spark, awkward_dir, tmp_path, stored
):
    one_hot_categories(spark, awkward_dir, str(tmp_path))
    category_cols = [
        name
        for name in stored("consumers_one_hot").columns
        if name.startswith("category")
    ]
    assert category_cols == [
        "category_",
        "category_Home",
        "category_a.b `c`",
        "category_home_",
    ]


def test_tokens_are_written_with_positions(spark, tmp_path, stored):
    write_table(
        tmp_path,
        "lexicon",
        [
            ("the", True, False, None, None, None),
            ("owls", False, False, "owl", None, None),
        ],
    )
    word_frequencies(
        spark,
        write_table(
            tmp_path, "reviews", [(1, None, "The OWLS. hoot, the owl", None)] * 2
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        stored("review_tokens"), [(1, 1, "owl"), (1, 2, "hoot,"), (1, 4, "owl")]
    )


def test_merge_reads_catalog_over_jdbc(spark, awkward_dir):
    merged_df = merge_three_sources(
        spark, awkward_dir, database_url="jdbc:derby:memory:catalog;create=true"
    )
    assert_matches_sql(merged_df, awkward_dir, MERGED_SOURCES)


def test_command_line(spark, awkward_dir, tmp_path, stored, monkeypatch, capsys):
    monkeypatch.setattr("tallyloom.__main__.build_session", lambda: spark)
    main(["cusum_change_points", awkward_dir, "--out", str(tmp_path)])
    assert "peak_cusum" in capsys.readouterr().out
    assert_matches_sql(
        stored("cusum_change_points"), awkward_dir, energy_sql.CHANGE_POINTS
    )
    assert not stored("cusum_curves").isEmpty()
