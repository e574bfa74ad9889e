"""Jobs on the grid graph, whose nodes are all consumers and all non-null power line endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.graph import (
    connected_components,
    graph_summary,
    undirected_edges,
)
from tallyloom.operators.joins import skew_aware_join
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import checkpoint_df


def _load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the registered nodes and the raw edge list."""
    nodes = read_table(spark, data_dir, "consumers").selectExpr("consumer_id AS node")
    return nodes, read_table(spark, data_dir, "grid_links").selectExpr(
        "from_id AS src", "to_id AS dst"
    )


def grid_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each node, to identify hubs and isolated consumers."""
    registered_nodes, edges = _load_graph(spark, data_dir)
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS node", "false AS is_registered"
    ).dropna()
    node_occurrences = endpoints.unionByName(
        registered_nodes.withColumn("is_registered", F.lit(True))
    )
    nodes = node_occurrences.groupBy("node").agg(
        F.bool_or("is_registered").alias("is_registered")
    )
    summary = graph_summary(nodes, undirected_edges(edges, "src", "dst"))
    return summary.selectExpr(
        "node AS node_id", "degree", "is_registered", "n_nodes", "n_links"
    )


def grid_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each node with its connected component, and flag whether the whole grid is connected."""
    components = connected_components(*_load_graph(spark, data_dir))
    is_connected = components.agg(
        F.min("component_id") == F.max("component_id")
    ).scalar()
    return components.withColumnRenamed("node", "node_id").withColumn(
        "grid_is_connected", is_connected
    )


def island_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each connected component, compute the mean load per metered node and the total shift needed to balance it."""
    readings = read_table(
        spark, data_dir, "meter_readings", ["consumer_id", "power_kw"]
    )
    loads = readings.groupBy(F.col("consumer_id").alias("node")).agg(
        F.avg("power_kw").alias("load")
    )
    components = connected_components(*_load_graph(spark, data_dir))
    nodes = checkpoint_df(
        components.join(loads, "node", "left").select("component_id", "load")
    )
    targets = checkpoint_df(
        nodes.dropna().groupBy("component_id").agg(F.avg("load").alias("target"))
    )
    by_component = skew_aware_join(nodes, targets, ["component_id"], "left").groupBy(
        "component_id"
    )
    return by_component.agg(
        F.count("*").alias("n_nodes"),
        F.count("load").alias("n_metered"),
        F.max("target").alias("target_kw"),
        F.max("load").alias("peak_kw"),
        F.expr("sum(abs(load - target)) / 2").alias("shift_kw"),
    )
