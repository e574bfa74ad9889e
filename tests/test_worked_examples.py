"""Test jobs and operators on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from tallyloom.operators import series
from tallyloom.operators.cleaning import impute_global, normalize_labels
from tallyloom.operators.encoding import label_encode
from tallyloom.operators.joins import merge_sources
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.scaling import minmax_scale, standardize
from tallyloom.operators.signals import cross_correlate
from tallyloom.plans.energy.readings import balance_load, event_impact
from tallyloom.plans.energy.series import power_autocorrelation
from tallyloom.plans.grid.jobs import grid_node_degrees
from tallyloom.plans.magnetic.jobs import magnetic_heatmap, magnetic_timeline
from tallyloom.plans.retail import reports
from tallyloom.plans.reviews.jobs import (
    bag_of_words,
    review_naive_bayes,
    review_sentiment,
)
from tallyloom.session import create_small_df
from tests.support import NAN, assert_rows_equal, write_table


def orders(data_dir, rows):
    """Write single-product retail orders from (order id, date, city, quantity, price, discount, rating, total) rows."""
    return write_table(
        data_dir,
        "retail_orders",
        [(i, *row[:3], "tea", *row[3:]) for i, row in enumerate(rows)],
    )


def readings(data_dir, rows):
    """Write meter readings from (consumer id, day of January 2026, power) rows."""
    records = [
        (i, day and datetime(2026, 1, day), consumer_id, kw, 0.0, "home")
        for i, (consumer_id, day, kw) in enumerate(rows)
    ]
    return write_table(data_dir, "meter_readings", records)


def test_sentiment(spark, tmp_path):
    lexicon = {
        "good": (0.6, None),
        "bad": (-0.4, None),
        "very": (None, 2.0),
        "not": (None, None),
    }
    write_table(
        tmp_path,
        "lexicon",
        [
            (word, False, word == "not", None, *weights)
            for word, weights in lexicon.items()
        ],
    )
    bodies = [
        "Good, bad.",
        "very good",
        "not very bad",
        "not at all good",
        "not good",
        None,
    ]
    data_dir = write_table(
        tmp_path, "reviews", [(i, None, body, None) for i, body in enumerate(bodies)]
    )
    expected = [
        (0, 2, 0.1),
        (1, 1, 1.0),
        (2, 1, 0.4),
        (3, 1, 0.6),
        (4, 1, -0.3),
        (5, 0, 0.0),
    ]
    assert_rows_equal(review_sentiment(spark, data_dir), expected)


def test_naive_bayes(spark, tmp_path):
    # The likelihoods for classes 1 and 0 are 4/6 and 1/3 for "aa", and 2/6 and 2/3 for "bb". The prior odds are 2.
    rows = [
        (1, None, "aa aa bb", 1),
        (2, None, "AA", 1),
        (3, None, "bb", 0),
        (4, None, "bb bb zz x", None),
    ]
    expected = [
        (1, 1, log(4), 1),
        (2, 1, log(4), 1),
        (3, 0, 0.0, 0),
        (4, None, log(1 / 2), 0),
    ]
    assert_rows_equal(
        review_naive_bayes(spark, write_table(tmp_path, "reviews", [*rows, rows[0]])),
        expected,
    )


def test_bag_of_words(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "documents", [(1, "I love this"), (2, "This is bad, BAD"), (3, None)]
    )
    expected = [
        (1, "love", 2, 1),
        (1, "this", 3, 1),
        (2, "this", 3, 1),
        (2, "is", 1, 1),
        (2, "bad", 0, 2),
    ]
    assert_rows_equal(bag_of_words(spark, data_dir), expected)


def test_best_sales_month_breaks_ties_by_earliest_month(spark, tmp_path):
    sales = [
        ("2025-03-01", " VELMORA", 10.0),
        ("2025-03-09", "ostrelle", 30.0),
        ("2025-04-01", "Velmora", 20.0),
    ]
    sales += [
        ("2025-02-30", "Velmora", 99.0),
        ("2025-05-01", "Elsewhere", 99.0),
        ("2025-03-02", "Velmora", NAN),
    ]
    data_dir = orders(
        tmp_path,
        [(1, day, city, 1.0, 1.0, 0.0, 3, total) for day, city, total in sales],
    )
    assert_rows_equal(reports.best_sales_month(spark, data_dir), [("2025-03", 20.0, 2)])


def test_dedup_revenue_delta_preserves_precision_with_large_totals(spark, tmp_path):
    sales = [(1, "a", 1e14), (1, "A", 19.99), (1, "b", 5.0), (2, "b", None)]
    data_dir = orders(
        tmp_path,
        [
            (order_id, None, city, 1.0, 1.0, 0.0, 3, total)
            for order_id, city, total in sales
        ],
    )
    expected = [("A", 1e14 + 20, 1e14, 19.99, 1), ("B", 5.0, 0.0, 5.0, 1)]
    assert_rows_equal(reports.dedup_revenue_delta(spark, data_dir), expected)


def test_price_lag_regression(spark, tmp_path):
    prices = [
        ("2025-01-01", 1.0),
        ("2025-01-02", 2.0),
        ("2025-01-02", 4.0),
        ("2025-01-09", 7.0),
    ]
    data_dir = orders(
        tmp_path, [(1, day, "a", 1.0, price, 0.0, 3, 1.0) for day, price in prices]
    )
    assert_rows_equal(
        reports.price_lag_regression(spark, data_dir), [("Tea", 2, 2.0, 1.0, 15.0)]
    )


def test_correlations(spark, tmp_path):
    rows = [
        (i, "2025-01-01", "a", 4.0 - i, float(i), 0.1, rating, 1.0)
        for i, rating in ((1, 1), (2, 3), (3, 2))
    ]
    actual = (
        reports.orders_correlations(spark, orders(tmp_path, rows))
        .filter("column_a = 'price'")
        .drop("column_a")
    )
    assert_rows_equal(
        actual,
        [
            ("price", 3, 1.0),
            ("quantity", 3, -1.0),
            ("discount", 3, None),
            ("rating", 3, 0.5),
        ],
    )


@pytest.mark.parametrize(
    ("first_day", "half_day"), [((6.0, -5.0), 1), ((-5.0, 6.0), 2), ((0.5, 0.5), 2)]
)
def test_half_revenue_date_uses_first_threshold_crossing_despite_refunds(
    spark, tmp_path, first_day, half_day
):
    sales = [
        *(("2025-01-01", quantity) for quantity in first_day),
        ("2025-01-02", 8.0),
        (None, 1.0),
    ]
    data_dir = orders(
        tmp_path,
        [
            (i, day, "a", quantity, 1.0, 0.0, 3, 0.0)
            for i, (day, quantity) in enumerate(sales)
        ],
    )
    actual = reports.orders_sales_report(spark, data_dir).select(
        "revenue", "half_revenue_date"
    )
    assert_rows_equal(actual, [(10.0, date(2025, 1, half_day))])


def test_event_impact_and_load_balancing(spark, tmp_path):
    rows = [
        (1, 13, 2.0),
        (1, 14, 4.0),
        (1, 15, 9.0),
        (1, 16, NAN),
        (2, 20, 1.0),
        (None, 1, 7.0),
    ]
    data_dir = readings(tmp_path, rows)
    assert_rows_equal(
        event_impact(spark, data_dir),
        [(1, 2, 1, 3.0, 9.0, 6.0), (2, 0, 1, None, 1.0, None)],
    )
    assert_rows_equal(
        balance_load(spark, data_dir), [(1, 5.0, 3.0, -2.0), (2, 1.0, 3.0, 2.0)]
    )


def test_autocorrelation(spark, tmp_path):
    # The lag-1 pairs are (1, 3), (3, 2) and (2, 4).
    data_dir = readings(
        tmp_path,
        [
            (1, 4, 4.0),
            (1, 1, 1.0),
            (1, 2, 3.0),
            (1, 2, 2.0),
            (1, None, 9.0),
            (2, 1, 5.0),
        ],
    )
    assert_rows_equal(
        power_autocorrelation(spark, data_dir), [(1, 3, -0.5), (2, 0, None)]
    )


def test_heatmap_and_timeline(spark, tmp_path):
    # The magnitudes have a mean of 6 and a standard deviation of 4.
    lines = [
        "time_s,x,y,z,place",
        *["0.1,3,4,0,Lounge"] * 15,
        "1e-1,0,0,22,Lounge",
        "0.2,0,5,0,lounge",
        "0,3,4,Lounge",
    ]
    data_dir = write_table(
        tmp_path,
        "magnetic_lines",
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    expected = [("Lounge", 0.1, 16, 97 / 16, 1, 22.0), ("lounge", 0.2, 1, 5.0, 0, None)]
    assert_rows_equal(magnetic_timeline(spark, data_dir), expected)
    top_row = [
        (0, 0, "Nursery", 0, None),
        (0, 1, "Lounge", 16, 97 / 16),
        (0, 2, "Router Shelf", 0, None),
    ]
    assert_rows_equal(magnetic_heatmap(spark, data_dir).filter("grid_row = 0"), top_row)


def test_node_degrees(spark, tmp_path):
    write_table(
        tmp_path,
        "consumers",
        [(consumer_id, *[None] * 10) for consumer_id in (1, 2, 5)],
    )
    data_dir = write_table(
        tmp_path, "grid_links", [(1, 2), (2, 1), (1, 3), (3, 3), (4, None)]
    )
    nodes = [(1, 2, True), (2, 1, True), (3, 1, False), (4, 0, False), (5, 0, True)]
    assert_rows_equal(
        grid_node_degrees(spark, data_dir), [(*node, 5, 2) for node in nodes]
    )


def test_scaling_and_imputation(spark):
    scaled_df = standardize(
        minmax_scale(
            create_small_df(spark, list(zip(range(10, 60, 10))), "x double"), ["x"]
        ),
        ["x"],
    )
    assert_rows_equal(
        scaled_df, [(10.0 + 10 * i, i / 4, (i - 2) / sqrt(2)) for i in range(5)]
    )
    df_with_nulls = create_small_df(
        spark, [(1, None), (None, 2), (3, 3), (4, 4)], "a double, b double"
    )
    imputed_df = impute_global(impute_global(df_with_nulls, ["a"]), ["b"], "median")
    assert_rows_equal(imputed_df, [(1.0, 3.0), (8 / 3, 2.0), (3.0, 3.0), (4.0, 4.0)])


def test_label_encoding_normalization_and_source_joins(spark):
    sizes = create_small_df(spark, list(zip("SMLS")), "size string")
    assert_rows_equal(
        label_encode(sizes, {"size": "code"}), list(zip("SMLS", (2, 1, 0, 2)))
    )
    assert_rows_equal(
        normalize_labels(
            create_small_df(spark, [("\ta-b o'c x_y ",)], "x string"), ["x"]
        ),
        [("A-B O'C X_Y",)],
    )
    a, b, c = (
        create_small_df(spark, list(zip((1, 2), pair)), f"id int, {pair} string")
        for pair in ("AB", "XY", "PQ")
    )
    assert_rows_equal(
        merge_sources(a, (b, ["id"]), (c, ["id"])),
        [(1, "A", "X", "P"), (2, "B", "Y", "Q")],
    )


def test_interpolation_running_total_and_cross_correlation(spark):
    series_with_nulls = Ordered.short(
        create_small_df(
            spark, list(enumerate([None, 2, None, 8, None])), "i int, x double"
        ),
        ["i"],
    )
    assert_rows_equal(
        series.interpolate_linear(series_with_nulls, "x").table(),
        list(enumerate([None, 2.0, 5.0, 8.0, 8.0])),
    )
    running_totals = (
        series.running_total(series_with_nulls, "x", "sum").table().drop("x")
    )
    assert_rows_equal(running_totals, list(enumerate([None, 2.0, None, 10.0, None])))
    signals = Ordered.short(
        create_small_df(spark, [(1, 0), (2, 1), (3, 0.5)], "x double, y double"), ["x"]
    )
    assert_rows_equal(
        cross_correlate(signals, "x", "y").drop("is_peak"),
        list(zip(range(-2, 3), [0.5, 2.0, 3.5, 3.0, 0.0])),
    )
