import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyloom.models.isolation import isolation_forest
from tallyloom.models.kmeans import kmeans
from tallyloom.plans.energy.models import (
    consumer_segments,
    energy_load_clusters,
    isolation_forest_anomalies,
    load_regimes,
)
from tallyloom.plans.energy.readings import MEASUREMENT_COLUMNS, approx_power_fences
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import stage_to_parquet
from tests.support import assert_rows_equal, to_sorted_pandas, load, table_to_rows


def squared_distances(points, centroids):
    return ((np.asarray(points)[:, None] - np.asarray(centroids)) ** 2).sum(-1)


def best_kmeans_cost(points, k, n_init):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(1)
            centroids = [
                points[labels == cluster].mean(0) for cluster in np.unique(labels)
            ]
        costs.append(squared_distances(points, centroids).min(1).sum())
    return min(costs)


def test_load_regimes(spark, data_dir):
    points = load(data_dir, "meter_readings")[MEASUREMENT_COLUMNS].dropna().to_numpy()
    actual = to_sorted_pandas(energy_load_clusters(spark, data_dir), "centre_power")
    sq_distances = squared_distances(
        points, actual[["centre_power", "centre_temperature"]]
    )
    assert list(actual.cluster_no) == [0, 1, 2]
    assert list(actual.n_points) == list(np.bincount(sq_distances.argmin(1)))
    assert_allclose(
        actual.squared_distance,
        np.bincount(sq_distances.argmin(1), sq_distances.min(1)),
    )


def test_load_regimes_are_independent_of_row_order(spark, sample_dir):
    reversed_df = read_table(spark, sample_dir, "meter_readings").orderBy(
        "reading_id", ascending=False
    )
    assert_rows_equal(
        load_regimes(stage_to_parquet(reversed_df)),
        table_to_rows(energy_load_clusters(spark, sample_dir)),
    )


def test_ten_percent_sample_gives_near_optimal_centroids(spark, sample_dir):
    points = load(sample_dir, "meter_readings")[MEASUREMENT_COLUMNS].dropna().to_numpy()
    assert to_sorted_pandas(
        energy_load_clusters(spark, sample_dir)
    ).squared_distance.sum() < 1.02 * best_kmeans_cost(points, 3, 5)


def test_consumer_segments(spark, data_dir):
    power = (
        load(data_dir, "meter_readings")
        .dropna(subset="power_kw")
        .groupby("consumer_id")
        .power_kw
    )
    points = np.column_stack([power.mean(), power.std(ddof=0)])
    actual = to_sorted_pandas(consumer_segments(spark, data_dir), "consumer_id")
    sq_distances = squared_distances(
        points, np.unique(actual[["centre_mean", "centre_stddev"]], axis=0)
    )
    assert_allclose(actual[["mean_kw", "stddev_kw"]], points, atol=1e-9)
    assert list(actual.segment) == list(sq_distances.argmin(1))
    assert set(actual.segment) == {0, 1, 2, 3}
    assert sq_distances.min(1).sum() < 1.05 * best_kmeans_cost(points, 4, 200)


def test_kmeans_finds_small_distant_cluster(spark):
    points_df = spark.range(50_000).selectExpr("if(id < 3, 1e4, id % 2 * 10) AS x")
    assert kmeans(points_df, ["x"], 3) == [(0.0,), (10.0,), (1e4,)]


def test_kmeans_assigns_centroid_to_rare_distinct_point(spark):
    points_df = spark.range(100_000).selectExpr(
        "if(id = 7, 1.1D, id % 3) AS x", "1D AS y"
    )
    assert kmeans(points_df, ["x", "y"], 4) == [(0, 1), (1, 1), (1.1, 1), (2, 1)]


def test_kmeans_logs_non_convergence_at_max_iterations(spark, caplog):
    kmeans(spark.range(100), ["id"], 3, max_iterations=1)
    assert "still moved" in caplog.text


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    assert kmeans(
        spark.range(9).selectExpr("double(id % 2) AS x", "1D AS y"), ["x", "y"], 4
    ) == [(0, 1), (1, 1)]


def test_isolation_forest_flags_outliers(spark, data_dir):
    actual = to_sorted_pandas(isolation_forest_anomalies(spark, data_dir), "reading_id")
    assert list(actual.reading_id) == sorted(
        set(
            load(data_dir, "meter_readings")
            .dropna(subset=MEASUREMENT_COLUMNS)
            .reading_id
        )
    )
    assert actual.anomaly_score.between(0, 1).all()
    assert actual.groupby(MEASUREMENT_COLUMNS).anomaly_score.nunique().max() == 1
    assert list(actual.is_anomaly) == list(
        actual.anomaly_score > actual.anomaly_score.quantile(0.99)
    )
    points = actual[MEASUREMENT_COLUMNS]
    z_score_norms = np.linalg.norm((points - points.mean()) / points.std(), axis=1)
    assert actual.is_anomaly.mean() > 0.005
    assert (
        z_score_norms[actual.is_anomaly].mean()
        > 2 * z_score_norms[~actual.is_anomaly].mean()
    )


@pytest.mark.parametrize(
    ("values", "anomalies"),
    [([5.0], []), ([5.0] * 300, []), ([*np.linspace(0, 1, 99), 9.0], [9.0])],
)
def test_isolation_forest_on_small_tables(spark, values, anomalies):
    actual = to_sorted_pandas(
        isolation_forest(
            spark.createDataFrame(pd.DataFrame({"x": values}).reset_index()),
            "index",
            ["x"],
        )
    )
    assert actual.anomaly_score.between(0, 1).all()
    assert list(actual.x[actual.is_anomaly]) == anomalies


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    groups = (
        load(data_dir, "meter_readings")
        .dropna(subset="power_kw")
        .groupby("category")
        .power_kw
    )
    for row, (category, power) in zip(
        to_sorted_pandas(approx_power_fences(spark, data_dir), "category").itertuples(),
        groups,
        strict=True,
    ):
        assert (row.category, row.n_values) == (category, len(power))
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (
                (power < estimate).mean() - 0.001
                <= quantile
                <= (power <= estimate).mean() + 0.001
            )
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        assert (
            row.n_outliers == (~power.between(row.lower_fence, row.upper_fence)).sum()
        )
