"""Test table operators on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_date_strict
from tallyloom.functions.formulas import square
from tallyloom.functions.text import extract_sentences
from tallyloom.operators import columns
from tallyloom.operators.aggregates import pivot_sum
from tallyloom.operators.cleaning import impute_global, normalize_labels, repair_range
from tallyloom.operators.encoding import label_encode, levels, one_hot
from tallyloom.operators.outliers import box_stats, iqr_outliers, zscore_outliers
from tallyloom.operators.quality import missing_report, quality_index
from tallyloom.operators.ranking import top_groups, top_with_other
from tallyloom.operators.resampling import resample_daily, resample_weekly
from tallyloom.operators.scaling import minmax_scale, standardize
from tests.support import NAN, assert_rows_equal


def column(spark, data_type, *values):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


def collect_values(df):
    return [value for (value,) in df.collect()]


def test_normalize_labels_matches_python_strip_and_title(spark):
    labels = [
        "\ta-b o'c x_y ",
        "\N{NO-BREAK SPACE}ÉSKAVEL\N{IDEOGRAPHIC SPACE}",
        "drive  2TB",
        "нова ТУЛІМКА",
        "ΟΣ",
        "ßa",
        " ",
    ]
    df = spark.createDataFrame(
        [(label, label) for label in [*labels, None]], "raw string, x string"
    )
    assert_rows_equal(
        normalize_labels(df, ["x"]),
        [(label, label.strip().title()) for label in labels] + [(None, None)],
    )


def test_parse_date_strict_accepts_only_valid_dates_in_exact_format(spark):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "2025-1-01",
        " 2025-01-01",
        "2025-01-01T00",
        "2025-01-01\n",
    ]
    assert (
        collect_values(column(spark, "string", *texts).select(parse_date_strict("x")))
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_period_inside_word_does_not_end_sentence(spark):
    df = column(spark, "string", " a.b c!\n\nd ... e", " ", None)
    assert collect_values(df.select(extract_sentences("x"))) == [
        ["a.b c!", "d ...", "e"],
        [],
        None,
    ]


def test_square_widens_int_and_returns_null_on_overflow(spark):
    assert collect_values(column(spark, "int", 999_999).select(square("x"))) == [
        999_998_000_001
    ]
    assert collect_values(
        column(spark, "bigint", -(2**63), 2**32).select(square("x"))
    ) == [None, None]


def test_downcast_rejects_out_of_range_values(spark):
    assert columns.downcast(
        column(spark, "bigint", 7, None), {"x": "smallint"}
    ).dtypes == [("x", "smallint")]
    with pytest.raises(PySparkException, match="does not fit smallint"):
        columns.downcast(column(spark, "bigint", 70_000), {"x": "smallint"}).collect()


def test_vector_magnitude_preserves_existing_column(spark):
    df = spark.createDataFrame([(2.0, 3.0, 6.0)], "x double, y double, z double")
    assert columns.vector_magnitude(df, "xyz").first().magnitude == 7
    assert (
        columns.vector_magnitude(df.withColumn("magnitude", F.lit(1)), "xyz")
        .first()
        .magnitude
        == 1
    )


def test_calendar_parts(spark):
    df = column(spark, "timestamp_ntz", datetime(2026, 3, 8, 2, 30))
    parts_df = columns.calendar_parts(
        df, "x", ["year", "month", "day", "weekday", "period"]
    ).drop("x")
    assert_rows_equal(parts_df, [(2026, 3, 8, 6, "2026-03")])


def test_scaling_uses_population_stddev(spark):
    scaled_df = standardize(
        minmax_scale(column(spark, "double", 1.0, 3.0, NAN), ["x"]), ["x"]
    )
    assert_rows_equal(
        scaled_df, [(1.0, 0.0, -1.0), (3.0, 1.0, 1.0), (None, None, None)]
    )


def test_constant_column_scales_to_zero_and_has_no_outliers(spark):
    constant_df = column(spark, "double", *[0.1] * 7)
    assert_rows_equal(
        standardize(minmax_scale(constant_df, ["x"]), ["x"]).distinct(),
        [(0.1, 0.0, 0.0)],
    )
    assert_rows_equal(
        zscore_outliers(constant_df, "x").distinct(), [(0.1, None, False)]
    )


def test_iqr_boundary_and_missing_values_are_not_outliers(spark):
    flagged_df = iqr_outliers(
        column(spark, "double", -0.21, 0.1, 0.2, 0.3, 0.6, NAN, None), "x"
    )
    assert collect_values(flagged_df.filter("is_outlier").select("x")) == [-0.21]
    assert flagged_df.filter("NOT is_outlier").count() == 6


def test_box_plot_whisker_is_clamped_to_quartile(spark):
    df = column(spark, "double", 0.0, 100.0, 100.0, 100.0).withColumn(
        "place", F.lit("p")
    )
    assert_rows_equal(
        box_stats(df, ["place"], "x").select("q1", "whisker_low", "n_outliers"),
        [(75.0, 75.0, 1)],
    )


def test_global_imputation(spark):
    df = column(spark, "double", 1.0, NAN, 2.0, 9.0)
    assert collect_values(impute_global(df, ["x"], "mean")) == [1, 4, 2, 9]
    assert collect_values(impute_global(df, ["x"], "median")) == [1, 2, 2, 9]
    with pytest.raises(ValueError, match="mode"):
        impute_global(df, ["x"], "mode")


@pytest.mark.parametrize("kind", ["int", "double"])
def test_out_of_range_values_are_imputed_with_group_median_of_valid_values(spark, kind):
    rows = [("a", 1), ("a", 4), ("a", 8), ("a", None), ("b", 0), (None, 5), (None, 9)]
    ratings_df = spark.createDataFrame(rows, "g string, x int").withColumn(
        "x", F.col("x").cast(kind)
    )
    expected = [
        ("a", 1.0),
        ("a", 4.0),
        ("a", 2.5),
        ("a", 2.5),
        ("b", None),
        (None, 5.0),
        (None, None),
    ]
    assert_rows_equal(repair_range(ratings_df, "x", ["g"]), expected)


def test_missing_report_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [(NAN, ""), (None, ""), (1.0, ""), (2.0, "")], "`a.b ``c` double, text string"
    )
    assert_rows_equal(missing_report(df), [("a.b `c", 2, 50.0)])


@pytest.mark.parametrize("approximate", [False, True])
def test_quality_index_with_computed_rates(spark, approximate):
    df = spark.createDataFrame(
        [(1, 3), (1, 9), (None, None), (None, 2)], "id int, rating int"
    )
    metrics_df = quality_index(
        df, "id", invalid=F.col("rating") > 5, outlier=0.0, approximate=approximate
    )
    assert_rows_equal(metrics_df, [(4, 3 / 8, 2, 0.5, 1 - (3 / 8 + 0.5 + 0.25) / 4)])


def test_top_groups_with_and_without_other_bucket(spark):
    sales_df = spark.createDataFrame(
        [("other", 4.0), ("b", 2.0), ("a", 2.0), ("c", 2.0), (None, 9.0)],
        "g string, x double",
    )
    assert_rows_equal(
        top_groups(sales_df, ["g"], "x", 2).select("rank", "g", "percent"),
        [(1, "other", 40.0), (2, "a", 20.0)],
    )
    expected = [
        (1, "other", 1, 4.0, 40.0),
        (2, "a", 1, 2.0, 20.0),
        (3, "other", 2, 4.0, 40.0),
    ]
    assert_rows_equal(top_with_other(sales_df, "g", "x", 2), expected)


def test_pivot_distinguishes_absent_cells_from_all_null_cells(spark):
    sales_df = spark.createDataFrame(
        [("x", "a", 1.0), ("x", "a", 2.0), ("y", "b", None)],
        "city string, item string, v double",
    )
    assert_rows_equal(
        pivot_sum(sales_df, ["city"], "item", "v"), [("x", 3.0, None), ("y", None, 0.0)]
    )


def test_weeks_end_on_sunday_and_empty_days_count_as_zero(spark):
    df = spark.createDataFrame(
        [(date(2024, 3, 3), 1.0), (date(2024, 3, 4), 2.0), (date(2024, 3, 6), 4.0)],
        "t date, x double",
    )
    weekly_df = resample_weekly(resample_daily(df, "t", "x"), "x")
    assert_rows_equal(
        weekly_df, [(date(2024, 3, 3), 1, 0, 1.0), (date(2024, 3, 10), 3, 1, 2.0)]
    )


def test_one_hot_disambiguates_levels_that_differ_only_in_case(spark):
    encoded_df = one_hot(column(spark, "string", "red", "Red", None), "x")
    assert encoded_df.columns == ["x_Red", "x_red_"]
    assert_rows_equal(encoded_df, [(0, 1), (1, 0), (0, 0)])


@pytest.mark.usefixtures("no_broadcast")
def test_high_cardinality_column_exceeds_level_limit_but_can_be_label_encoded(spark):
    labels_df = spark.range(10_001).selectExpr("id", "lpad(id, 5, '0') AS x")
    with pytest.raises(ValueError, match="label_encode"):
        levels(labels_df, "x")
    assert (
        label_encode(labels_df, {"x": "code"}).filter("code <=> id").count() == 10_001
    )
