"""Operators on undirected graphs stored as ``nodes(node)`` and ``edges(src, dst)`` tables with 64-bit ids."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import sum_or_zero
from tallyloom.operators.batches import rebatch, hash_ids
from tallyloom.operators.joins import skew_aware_join, checkpoint_and_join
from tallyloom.sources.workspace import checkpoint_df, checkpoint_with_metrics

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_TASK = 2_000_000


def undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct edges with ``src < dst``, dropping self-loops and edges with a NULL endpoint."""
    valid_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    return valid_edges.select(
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    ).distinct()


def graph_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``degree`` and the graph totals ``n_nodes`` and ``n_links``. Edges must be distinct."""
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    counts = endpoints.groupBy("node").agg(F.count("*").alias("degree"))
    degrees = checkpoint_df(nodes.join(counts, "node", "left").fillna(0, ["degree"]))
    totals = degrees.selectExpr(
        "struct(count(*) AS n_nodes, sum(degree) DIV 2 AS n_links)"
    ).scalar()
    return degrees.withColumn("_whole", totals).select(*degrees.columns, "_whole.*")


def lowest_connected(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, using union-find on the edges ``(src[i], dst[i])``."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _emit_star_edges(
    batches: Iterator[pa.RecordBatch], seed: int, edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from every node to a randomly chosen centre of its local component."""
    for chunk in rebatch(batches, edges_per_task):
        endpoints = np.concatenate([chunk["src"], chunk["dst"]])
        _, first_index, inverse = np.unique(
            hash_ids(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        yield pa.record_batch(
            {
                "src": nodes,
                "dst": nodes[lowest_connected(len(nodes), *inverse.reshape(2, -1))],
            }
        )


def _contract_edges(
    edges: DataFrame, seed: int, edges_per_task: int
) -> tuple[DataFrame, int]:
    """Return each ``node`` with its ``centres`` (at most one per chunk), and the total count beyond one per node.

    The first pass contracts edges within their existing partitions, leaving a high-degree node with only one outgoing
    edge per chunk. The second pass repartitions by node, so only the lowest-hash node in a neighbourhood can remain a
    centre.
    """

    def contract_partitions(df: DataFrame) -> DataFrame:
        # Sort so that a retried task forms the same chunks and its output is consistent with the first attempt.
        emit_stars = partial(_emit_star_edges, seed=seed, edges_per_task=edges_per_task)
        return df.sortWithinPartitions("src", "dst").mapInArrow(
            emit_stars, "src bigint, dst bigint"
        )

    star_edges = contract_partitions(contract_partitions(edges).repartition("src"))
    centres = star_edges.groupBy(F.col("src").alias("node")).agg(
        F.collect_set("dst").alias("centres")
    )
    centres, (n_extra_centres,) = checkpoint_with_metrics(
        centres, sum_or_zero(F.size("centres") - 1)
    )
    return centres, n_extra_centres


def component_labels(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return each edge endpoint as ``node``, with a representative node of its component as ``label``."""
    contracted, n_remaining = _contract_edges(edges, depth, edges_per_task)
    contracted = contracted.withColumn("label", F.array_min("centres"))
    cross_edges = contracted.select(
        F.col("label").alias("src"), F.explode("centres").alias("dst")
    ).filter("src != dst")
    labels = contracted.select("node", "label")
    if n_remaining == 0:
        return labels
    coarse_edges = (
        cross_edges.repartition(1)
        if n_remaining <= edges_per_task
        else cross_edges.distinct()
    )
    coarse_labels = component_labels(coarse_edges, edges_per_task, depth + 1).toDF(
        "label", "_coarser"
    )
    joined = skew_aware_join(labels, coarse_labels, ["label"], "left")
    return checkpoint_df(
        joined.select("node", F.coalesce("_coarser", "label").alias("label"))
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component_id`` (the lowest id in its component) and ``component_size``.

    Duplicate nodes and edges are allowed, and every non-null edge endpoint counts as a node. Uses randomised
    contraction (based on Bögeholz, Brand and Todor 2020). Each level shrinks the graph by a constant factor regardless
    of its diameter, so the total cost is a small multiple of the cost of the first level.
    """
    self_loops = nodes.selectExpr("node AS src", "node AS dst")
    graph = (
        edges.selectExpr("coalesce(src, dst) AS src", "coalesce(dst, src) AS dst")
        .unionByName(self_loops)
        .dropna()
    )
    labels = component_labels(
        graph.selectExpr("bigint(src)", "bigint(dst)"), edges_per_task
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return checkpoint_and_join(labels, components, ["label"]).drop("label")
