"""Test connected components and DBSCAN against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tallyloom.models.density import NOISE, dbscan
from tallyloom.operators.graph import connected_components
from tests.support import to_sorted_pandas


def reference_component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(1)
        ),
        labels,
    ):
        labels = new_labels
    return labels


def assert_components_match_reference(spark, edges_per_task):
    rng = np.random.default_rng(5)
    ids = rng.permutation(900)
    chain_edges = np.column_stack([ids[:299], ids[1:300]])
    star_edges = np.column_stack([np.full(299, ids[300]), ids[301:600]])
    edges = rng.permutation(
        np.vstack(
            [chain_edges, star_edges, star_edges, rng.choice(ids[600:], (170, 2))]
        )
    )
    adjacency = np.zeros((900, 900), bool)
    adjacency[*edges.T] = True
    expected = reference_component_labels(adjacency | adjacency.T)

    edges_df = spark.createDataFrame(
        pd.DataFrame(edges - 450, columns=["src", "dst"])
    ).repartition(40)
    actual = to_sorted_pandas(
        connected_components(
            spark.range(-450, 450).toDF("node"), edges_df, edges_per_task
        ),
        "node",
    )
    assert list(actual.component_id + 450) == list(expected)
    assert list(actual.component_size) == list(np.bincount(expected)[expected])


def test_components_of_chain_star_and_random_subgraphs(spark):
    assert_components_match_reference(spark, edges_per_task=10_000)


@pytest.mark.usefixtures("no_broadcast")
def test_components_when_graph_exceeds_edges_per_task(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_components_match_reference(spark, edges_per_task=20)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_clusters_match_reference(spark, points, eps, min_samples, dense_threshold):
    within_eps = np.sqrt(((points[:, None] - points) ** 2).sum(-1)) <= eps
    is_core = within_eps.sum(1) >= min_samples
    labels = np.where(
        within_eps & is_core,
        reference_component_labels(within_eps & is_core & is_core[:, None]),
        len(points),
    ).min(1)

    df = spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"]).reset_index())
    actual = to_sorted_pandas(
        dbscan(df, "index", "x", "y", eps, min_samples, dense_threshold), "index"
    )
    assert list(actual.is_core) == list(is_core)
    assert list(actual.cluster_id) == list(
        np.where(labels < len(points), labels, NOISE)
    )
    return actual


@pytest.mark.parametrize(
    ("eps", "min_samples", "crowd"), [(0.1, 5, 32), (0.17, 4, 4), (0.125, 1, 1)]
)
def test_dbscan_matches_reference(spark, eps, min_samples, crowd):
    rng = np.random.default_rng(8)
    blobs = [
        rng.normal(mean, stddev, (150, 2))
        for mean, stddev in ((0, 0.04), (0.3, 0.05), (-1, 0.3), (0, 2))
    ]
    distant_points = [[1e17, 0.0]] * 3 + [[1e17 + 16, 0.0]] * 2
    lattice = [[5 + 0.125 * step, 5.0] for step in range(6)] * 2
    assert_clusters_match_reference(
        spark,
        rng.permutation(np.vstack([*blobs, distant_points, lattice])),
        eps,
        min_samples,
        crowd,
    )


@pytest.mark.parametrize(("nearest", "n_clusters"), [(0.10001, 2), (0.09999, 1)])
def test_dense_clusters_merge_only_if_closest_pair_is_within_eps(
    spark, nearest, n_clusters
):
    direction = np.array([1, 1]) / np.sqrt(2)
    normal = np.array([1, -1]) / np.sqrt(2)
    line = np.linspace(-0.04, 0.04, 120)[:, None] * direction
    offset_line = (
        line + np.where(np.arange(120) == 77, nearest, 0.101)[:, None] * normal
    )
    assert (
        assert_clusters_match_reference(
            spark, np.vstack([line, offset_line]), 0.1, 5, 5
        ).cluster_id.nunique()
        == n_clusters
    )
