"""K-means clustering on unscaled features.

All restarts run together: a single aggregation over the points samples the next initial centre, or updates the centres,
for every run. Only the centres are collected to the driver, and they do not depend on row order or partitioning.
"""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED, SeededRandom
from tallyloom.functions.formulas import squared_distance
from tallyloom.operators.batches import to_vector
from tallyloom.operators.columns import drop_missing
from tallyloom.sources.workspace import checkpoint_df

log = logging.getLogger(__name__)

Centre = tuple[float, ...]


def _assign_nearest_centre(
    points: DataFrame, centres_by_run: Mapping[int, Sequence[Centre]], n_dims: int
) -> DataFrame:
    """Return one row per point and run (``start``), with the nearest ``cluster`` and the squared ``distance`` to it."""
    # Pass the centres as a single literal so that updating them does not trigger new Spark code generation.
    run_centres = F.explode(
        F.from_json(
            F.lit(json.dumps(centres_by_run)), "map<string, array<array<double>>>"
        )
    )
    dist_exprs = [
        " + ".join(
            "{0} * {0}".format(f"(x{dim} - value[{cluster}][{dim}])")
            for dim in range(n_dims)
        )
        for cluster in range(max(map(len, centres_by_run.values())))
    ]
    distances = points.select("*", run_centres).selectExpr(
        "*", f"array({', '.join(dist_exprs) or '1D'}) AS distances"
    )
    nearest = (
        "array_position(distances, array_min(distances)) - 1 AS cluster",
        "array_min(distances) AS distance",
    )
    return distances.selectExpr(*points.columns, "int(key) AS start", *nearest)


def _init_centres(
    points: DataFrame, cols: Sequence[str], k: int, restarts: int, seed: int
) -> dict[int, list[Centre]]:
    """Choose the initial centres of each run with k-means++.

    Weighted sampling is done by picking the point with the smallest exponential variate divided by its weight.
    """
    centres_by_run = {run: [] for run in range(restarts)}
    for step in range(k):
        sort_key = SeededRandom(F.struct("start", *cols), seed).exponential(
            f"seed{step}"
        ) / F.expr("copies * distance")
        candidates = _assign_nearest_centre(points, centres_by_run, len(cols)).filter(
            "distance > 0"
        )
        for run, point in (
            candidates.groupBy("start")
            .agg(F.min_by(to_vector(cols), sort_key))
            .collect()
        ):
            centres_by_run[run].append(tuple(point))
    return centres_by_run


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    restarts: int = 10,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-3,
    max_iterations: int = 300,
) -> list[Centre]:
    """Return the centres of the best of ``restarts`` runs, in ascending order.

    Fewer than ``k`` centres are returned if there are fewer than ``k`` distinct points. A run converges once its
    relative cost reduction in an iteration is below ``tolerance``; a warning is logged if it reaches ``max_iterations``
    first. A run with an empty cluster ranks below any run without one.
    """
    cols = [f"x{dim}" for dim in range(len(features))]
    feature_df = (
        drop_missing(df, features)
        .select(*[F.col(name).cast("double") for name in features])
        .toDF(*cols)
    )
    points = checkpoint_df(feature_df.groupBy(*cols).agg(F.count("*").alias("copies")))
    active = {
        run: centres
        for run, centres in _init_centres(points, cols, k, restarts, seed).items()
        if centres
    }
    means = to_vector([F.expr(f"sum(copies * {col}) / sum(copies)") for col in cols])
    results = {}
    for _ in range(max_iterations):
        if not active:
            break
        clusters = _assign_nearest_centre(points, active, len(cols)).groupBy(
            "start", "cluster"
        )
        clusters = sorted(
            clusters.agg(
                means.alias("mean"), F.expr("sum(copies * distance) AS cost")
            ).collect()
        )
        for run, centres in list(active.items()):
            stats = {row.cluster: row for row in clusters if row.start == run}
            cost = sum(row.cost for row in stats.values())
            previous = results.get(run)
            results[run] = (
                -len(stats),
                cost,
                sorted(centres[cluster] for cluster in stats),
            )
            active[run] = [
                tuple(stats[i].mean) if i in stats else centre
                for i, centre in enumerate(centres)
            ]
            if active[run] == centres or (
                previous and cost >= (1 - tolerance) * previous[1]
            ):
                del active[run]
    if active:
        log.warning(
            "k-means: %d of %d starts still moved after %d iterations",
            len(active),
            restarts,
            max_iterations,
        )
    return min(results.values())[2] if results else []


def assign_clusters(
    df: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> DataFrame:
    """Drop rows with missing features and add the nearest ``cluster``, its ``centre`` and the ``squared_distance``."""
    if not centres:
        return assign_clusters(df.limit(0), features, [(0.0,) * len(features)])
    distances = F.array(*[squared_distance(features, centre) for centre in centres])
    nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    assigned = drop_missing(df, features).withColumns(
        {"cluster": nearest, "squared_distance": F.array_min(distances)}
    )
    return assigned.withColumn(
        "centre", F.get(F.lit([list(centre) for centre in centres]), "cluster")
    )
