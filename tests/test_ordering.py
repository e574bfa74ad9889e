"""Operators on range-partitioned series must match pandas results on the unpartitioned series."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators import series as ops
from tallyloom.operators.ordering import RANGE_COL, Ordered
from tallyloom.operators.ranking import block_means, assign_ntile, add_sort_position
from tallyloom.operators.signals import ar_filter, haar_wavelet
from tests.support import assert_rows_equal, to_sorted_pandas, table_to_rows


@pytest.fixture(scope="module")
def table():
    """Return skewed data with a hot key, a few short series, a NULL key, and gaps that span whole range partitions."""
    rng = np.random.default_rng(1)
    keys = (
        ["hot"] * 400
        + ["one"]
        + ["pair"] * 2
        + ["mid"] * 40
        + [None] * 30
        + ["void"] * 20
    )
    pdf = pd.DataFrame(
        {"key": keys, "t": range(len(keys)), "full": rng.normal(5, 2, len(keys))}
    )
    missing = (
        (rng.random(len(pdf)) < 0.3)
        | pdf.t.between(100, 190)
        | (pdf.t < 25)
        | pdf.t.between(370, 399)
    )
    return pdf.assign(gappy=pdf.full.mask(missing | (pdf.key == "void")))


@pytest.fixture(params=["long", "short", "long without keys"])
def case(request, spark, table):
    keys = [] if request.param == "long without keys" else ["key"]
    df = spark.createDataFrame(table.sample(frac=1, random_state=0)).repartition(5)
    series = (Ordered.short if request.param == "short" else Ordered.long)(
        df, ["t"], keys
    )
    return series, table.groupby(
        table.key.fillna("none") if keys else np.zeros(len(table)), sort=False
    )


def test_positions_and_running_totals(case):
    series, groups = case
    actual = to_sorted_pandas(
        ops.running_total(
            series.numbered("position", "length"), "gappy", "total"
        ).table(),
        "t",
    )
    assert list(actual.position) == list(groups.cumcount())
    assert list(actual.length) == list(groups.t.transform("size"))
    assert_allclose(actual.total, groups.gappy.cumsum())


def test_lags_span_multiple_range_partitions(case):
    series, groups = case
    actual = to_sorted_pandas(ops.lag_features(series, "gappy", (1, 50)).table(), "t")
    assert_allclose(actual.gappy_lag1, groups.gappy.shift(1))
    assert_allclose(actual.gappy_lag50, groups.gappy.shift(50))


def test_rolling_mean(case):
    series, groups = case
    actual = to_sorted_pandas(
        ops.rolling_mean(series, "gappy", "mean", 40).table(), "t"
    )
    assert_allclose(
        actual["mean"],
        groups.gappy.transform(lambda values: values.rolling(40, min_periods=1).mean()),
    )


@pytest.mark.parametrize(
    ("fill", "method"),
    [
        (ops.fill_forward, pd.Series.ffill),
        (ops.fill_backward, pd.Series.bfill),
        (ops.interpolate_linear, pd.Series.interpolate),
    ],
)
def test_gaps_of_any_length_are_filled(case, fill, method):
    series, groups = case
    assert_allclose(
        to_sorted_pandas(fill(series, "gappy").table(), "t").gappy,
        groups.gappy.transform(method),
    )


@pytest.mark.parametrize("alpha", [0.8, -1.0])
def test_ar_filter(case, alpha):
    def reference_ar_filter(values):
        states = [0.0]
        for value in values.fillna(0).iloc[1:]:
            states.append(alpha * states[-1] + value)
        return states

    series, groups = case
    actual = to_sorted_pandas(ar_filter(series, "gappy", "state", alpha).table(), "t")
    assert_allclose(
        actual.state, groups.gappy.transform(reference_ar_filter), atol=1e-9
    )


def test_ar_filter_preserves_state_across_arrow_batches(spark):
    ones_df = spark.range(25_000).withColumn("x", F.lit(1.0))
    assert (
        ar_filter(Ordered.short(ones_df, ["id"]), "x", "state", 1.0)
        .table()
        .where("state != id")
        .isEmpty()
    )


@pytest.mark.parametrize("period", [4, 7])
def test_seasonal_decomposition(case, period):
    weights = np.ones(period) if period % 2 else np.r_[0.5, np.ones(period - 1), 0.5]

    def compute_trend(values):
        smoothed = values.rolling(len(weights), center=True).apply(
            lambda window: window @ weights / period
        )
        return smoothed if len(values) >= 2 * period else smoothed * np.nan

    def compute_seasonal(values):
        phase = np.arange(len(values)) % period
        means = (values - compute_trend(values)).groupby(phase).mean()
        return (means - means.mean()).to_numpy()[phase]

    series, groups = case
    actual = to_sorted_pandas(ops.decompose(series, "full", period).table(), "t")
    assert_allclose(actual.trend, groups.full.transform(compute_trend))
    assert_allclose(actual.seasonal, groups.full.transform(compute_seasonal))
    assert_allclose(actual.residual, actual.full - actual.trend - actual.seasonal)


def test_cusum_peaks_at_change_point(case):
    series, groups = case
    cusum_series = ops.cusum(series, "full")
    expected = groups.full.transform(lambda values: (values - values.mean()).cumsum())
    assert_allclose(
        to_sorted_pandas(cusum_series.table(), "t").cusum, expected, atol=1e-9
    )
    peaks = [
        expected[group.index].abs().idxmax() for _, group in groups if len(group) > 1
    ]
    assert list(
        to_sorted_pandas(ops.change_points(cusum_series, "full"), "t").t
    ) == sorted(peaks)


@pytest.mark.parametrize("n_rows", [3, 1000])
def test_assign_ntile_matches_spark_ntile(spark, n_rows):
    df = spark.range(n_rows).selectExpr("xxhash64(id) AS id", "id % 7 = 0 AS rare")
    for keys, strata in (([], []), (["rare"], [F.col("rare"), ~F.col("rare")])):
        ntile_df = df.withColumn(
            "tile", F.ntile(6).over(Window.partitionBy(*keys).orderBy("id"))
        )
        assert (
            ntile_df.where(F.col("tile") == assign_ntile(df, "id", 6, strata)).count()
            == n_rows
        )


def test_haar_wavelet_preserves_energy_of_long_series(spark):
    signal_df = spark.range(64).selectExpr("id", "sin(id) AS x")
    actual = to_sorted_pandas(
        haar_wavelet(Ordered.long(signal_df, ["id"]), "x", level=3),
        "band",
        "coefficient_no",
    )
    assert actual.groupby("band").coefficient_no.max().to_dict() == {
        "a3": 7,
        "d1": 31,
        "d2": 15,
        "d3": 7,
    }
    assert (actual.coefficient**2).sum() == pytest.approx(
        (np.sin(np.arange(64)) ** 2).sum()
    )


def test_hot_key_with_single_timestamp_is_split_across_range_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "0 AS moment", "id"
    )
    partition_sizes = (
        Ordered.long(df, ["moment", "id"], ["key"])
        .rows.groupBy("key", RANGE_COL)
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 3_000


@pytest.mark.parametrize(
    ("formula", "flooded"), [("id DIV 2", False), ("greatest(id - 3000, 0)", True)]
)
def test_distinct_removes_duplicates_with_and_without_skew(spark, formula, flooded):
    series = Ordered.long(spark.range(6000).selectExpr(f"{formula} AS t"), ["t"])
    assert series.pivots.flooded == flooded
    assert sorted(table_to_rows(series.distinct().numbered("position").table())) == [
        (t, t) for t in range(3000)
    ]


def test_query_plan_stays_small_with_thousands_of_range_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        series = Ordered.long(spark.range(100_000), ["id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(series.pivots.levels) == 13
    assert (
        series.numbered("position")
        .rows.where(f"{RANGE_COL} >= 0 AND position = id")
        .count()
        == 100_000
    )


def test_sort_distributes_skewed_duplicates_across_partitions(spark):
    df = spark.range(0, 24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 5, id) AS x"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = to_sorted_pandas(
            add_sort_position(df, ["x"]).withColumn("task", F.spark_partition_id()),
            "position",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert list(actual.position) == list(range(24_000))
    assert actual.x.is_monotonic_increasing
    assert actual.task.value_counts().max() < 6_000


def test_block_means_with_fewer_rows_than_blocks(spark):
    df = spark.createDataFrame([(9, 4.0), (3, None), (9, 4.0)], "id bigint, x double")
    assert_rows_equal(
        block_means(df, "x", "id", 8),
        [(1, 1, 3, 3, None), (2, 1, 9, 9, 4.0), (3, 1, 9, 9, 4.0)],
    )
