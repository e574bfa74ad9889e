"""Exact density-based clustering (DBSCAN) of 2D points, using the grid algorithm of Gan and Tao (2015).

Grid cells are small enough that all points in a cell are neighbours. A cell with at least ``min_samples`` points
therefore contains only core points of a single cluster, and is represented by its lowest id, the *anchor*. Any other
point is its own anchor. Only points in sparse cells run a neighbour search, which bounds the number of comparisons per
point. Two dense cells are never compared point by point.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.columns import drop_missing
from tallyloom.operators.graph import connected_components
from tallyloom.operators.joins import skew_aware_join, concat
from tallyloom.session import run_concurrently
from tallyloom.sources.workspace import checkpoint_df

NOISE = -1

_CELL_KEY = ["i", "j"]
_REFINEMENT = 4
_ROUNDING_MARGIN = 1.000001


def _within_eps(dx: str, dy: str, eps: float) -> Column:
    return F.expr(f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))") <= eps


def _grid_cell(cell_size: float) -> list[Column]:
    return [
        F.rint(F.col("x") / cell_size).alias("i"),
        F.rint(F.col("y") / cell_size).alias("j"),
    ]


def _replicate_to_neighbour_cells(
    df: DataFrame, cell_size: float, eps: float
) -> DataFrame:
    """Replicate each row to every cell that may contain a point within ``eps`` of the row's own cell."""
    radius = math.floor(eps / cell_size) + 1
    for axis in _CELL_KEY:
        shifted = F.array(
            *[F.col(axis) + offset for offset in range(-radius, radius + 1)]
        )
        df = df.withColumn(axis, F.explode(F.array_distinct(shifted)))
    return df


def _compute_bounding_boxes(points: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each box into an ``outline`` struct with its bounds, a sample point and the anchor of its cell."""
    bbox_fields = "anchor, box, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1, min_by(y, x) AS y"
    return checkpoint_df(
        points.groupBy(*keys, "anchor", "box").agg(
            F.expr(f"struct({bbox_fields}) AS outline")
        )
    )


def _link_dense_cells(points: DataFrame, cell_size: float, eps: float) -> DataFrame:
    """Return an edge between the anchors of every two dense cells whose closest points are within ``eps``.

    A pair of boxes is linked if their sample points are neighbours, and pruned if their bounds are more than ``eps``
    apart. The remaining pairs are subdivided into smaller boxes, down to single points if necessary.
    """
    points = points.withColumn("box", F.col("anchor"))
    cells = _compute_bounding_boxes(points, _CELL_KEY)
    nearby = _replicate_to_neighbour_cells(
        cells.select(*_CELL_KEY, F.col("outline").alias("a")), cell_size, eps
    )
    pairs = nearby.join(
        cells.select(*_CELL_KEY, F.col("outline").alias("b")), _CELL_KEY
    ).filter("a.anchor < b.anchor")
    in_range = _within_eps(
        "greatest(0, a.x0 - b.x1, b.x0 - a.x1)",
        "greatest(0, a.y0 - b.y1, b.y0 - a.y1)",
        eps,
    )
    is_linked = _within_eps("a.x0 - b.x0", "a.y - b.y", eps)
    edges = []
    while True:
        candidates = checkpoint_df(
            pairs.filter(in_range).selectExpr(
                "a.anchor AS src", "b.anchor AS dst", "a", "b"
            )
        )
        edges.append(candidates.filter(is_linked).select("src", "dst").distinct())
        pending = candidates.join(edges[-1], ["src", "dst"], "left_anti").selectExpr(
            "a.box AS box_a", "b.box AS box_b"
        )
        if pending.isEmpty():
            return concat(edges)
        cell_size /= _REFINEMENT
        boxes_to_split = checkpoint_df(
            pending.select(F.explode(F.array("box_a", "box_b")).alias("box")).distinct()
        )
        child_cols = {
            "parent": F.col("box"),
            "box": F.xxhash64("box", *_grid_cell(cell_size)),
        }
        points = checkpoint_df(
            skew_aware_join(points, boxes_to_split, ["box"], "left_semi").withColumns(
                child_cols
            )
        )
        child_boxes = _compute_bounding_boxes(points, ["parent"]).select(
            "parent", "outline"
        )
        pairs = pending
        for side in ("a", "b"):
            pairs = skew_aware_join(
                pairs, child_boxes.toDF(f"box_{side}", side), [f"box_{side}"]
            )


def _find_neighbours(
    points: DataFrame, query_points: DataFrame, cell_size: float, eps: float
) -> DataFrame:
    """Return each query point's anchor (``src``), neighbour ``count`` and distinct neighbour ``anchors``."""
    deltas = (
        f"greatest(0, abs({axis} - {idx} * {cell_size!r}D) - {cell_size / 2!r}D)"
        for axis, idx in zip("xy", _CELL_KEY)
    )
    nearby = _replicate_to_neighbour_cells(query_points, cell_size, eps).filter(
        _within_eps(*deltas, eps * _ROUNDING_MARGIN)
    )
    probes = nearby.selectExpr(
        *_CELL_KEY, "id AS probe", "anchor AS src", "x AS px", "y AS py"
    )
    pairs = skew_aware_join(points, probes, _CELL_KEY).filter(
        _within_eps("x - px", "y - py", eps)
    )
    grouped = pairs.groupBy("probe", "src")
    return checkpoint_df(
        grouped.agg(
            F.count("*").alias("count"), F.collect_set("anchor").alias("anchors")
        )
    )


def dbscan(
    df: DataFrame,
    id_col: str,
    x: str,
    y: str,
    eps: float = 0.1,
    min_samples: int = 5,
    dense_threshold: int = 32,
) -> DataFrame:
    """Return ``is_core`` and ``cluster_id`` for each point with known coordinates. Ids must be unique integers.

    A core point has at least ``min_samples`` points within ``eps``, including itself. A cluster's id is its lowest
    core point id. Other points take the lowest cluster id among their core neighbours, or ``NOISE`` if they have none.
    A cell is treated as dense above ``dense_threshold`` points; this setting affects performance only.
    """
    # Use a power of two so that assigning a point to a cell introduces no floating-point error.
    cell_size = 2.0 ** math.floor(math.log2(eps / math.sqrt(2)))
    coords = (
        drop_missing(df, [x, y])
        .select(F.col(id_col).cast("bigint"), x, y)
        .toDF("id", "x", "y")
    )
    coords = coords.select("*", *_grid_cell(cell_size))
    cells = checkpoint_df(
        coords.groupBy(*_CELL_KEY).agg(
            F.count("*").alias("size"), F.min("id").alias("anchor")
        )
    )
    anchor = F.when(F.col("size") >= min_samples, F.col("anchor")).otherwise(
        F.col("id")
    )
    points = checkpoint_df(
        skew_aware_join(coords, cells, _CELL_KEY).withColumn("anchor", anchor)
    )

    is_dense = F.col("size") > max(dense_threshold, min_samples)
    is_core = F.col("count") >= min_samples
    neighbours, dense_edges = run_concurrently(
        df.sparkSession,
        lambda: _find_neighbours(points, points.filter(~is_dense), cell_size, eps),
        lambda: _link_dense_cells(points.filter(is_dense), cell_size, eps),
    )
    adjacency = neighbours.select("src", "count", F.explode("anchors").alias("dst"))
    edges = adjacency.filter(is_core).join(
        neighbours.filter(~is_core).selectExpr("src AS dst"), "dst", "left_anti"
    )
    edges = edges.select("src", "dst").unionByName(dense_edges)
    clusters = connected_components(
        cells.filter(is_dense).selectExpr("anchor AS node"), edges
    )

    cores = clusters.selectExpr(
        "node AS anchor", "true AS is_core", "component_id AS cluster_id"
    )
    border_edges = adjacency.filter(~is_core).join(
        cores.withColumnRenamed("anchor", "dst"), "dst"
    )
    borders = border_edges.groupBy("src").agg(F.lit(False), F.min("cluster_id"))
    labelled = skew_aware_join(
        points.select("id", "anchor"),
        checkpoint_df(cores.union(borders)),
        ["anchor"],
        "left",
    )
    return (
        labelled.drop("anchor")
        .fillna({"is_core": False, "cluster_id": NOISE})
        .withColumnRenamed("id", id_col)
    )
