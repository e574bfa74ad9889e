"""Anomaly detection with an isolation forest (Liu, Ting and Zhou 2008)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED, SeededRandom
from tallyloom.operators.batches import as_matrix, to_vector
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.quantiles import column_quantiles
from tallyloom.session import create_small_df, spread
from tallyloom.sources.files import read_parquet, write_parquet
from tallyloom.sources.workspace import stage_to_parquet, staging

Tree = tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]

_MODEL_SCHEMA = (
    "features array<string>, "
    "trees array<struct<levels: array<struct<feature: array<int>, cut: array<double>>>, lengths: array<double>>>, "
    "typical double, threshold double"
)


def _expected_depth(size: np.ndarray) -> np.ndarray:
    """Return the average number of random splits needed to isolate one of ``size`` points."""
    clamped = np.maximum(size, 2)
    return np.where(
        size > 2,
        2 * (np.log(clamped - 1) + np.euler_gamma - (clamped - 1) / clamped),
        size == 2,
    )


def _build_tree(points: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build a complete binary tree: each node's split feature and split value by level, and each leaf's path length.

    A node whose points are all equal is not split: its infinite split value routes every point to its leftmost leaf.
    """
    node_idx = np.zeros(len(points), np.intp)
    depths = np.zeros(1)
    levels = []
    for level in range(math.ceil(math.log2(max(len(points), 2)))):
        nodes = np.arange(2**level)
        low, high = (
            np.full((len(nodes), points.shape[1]), initial)
            for initial in (points.max(), points.min())
        )
        np.minimum.at(low, node_idx, points)
        np.maximum.at(high, node_idx, points)
        feature = (rng.random(low.shape) * (high > low)).argmax(1)
        low = low[nodes, feature]
        high = high[nodes, feature]
        split = np.where(
            high > low, low + rng.random(len(nodes)) * (high - low), np.inf
        )
        node_idx = 2 * node_idx + (
            points[np.arange(len(points)), feature[node_idx]] > split[node_idx]
        )
        depths = np.repeat(depths + (high > low), 2)
        levels.append((feature, split))
    return levels, depths + _expected_depth(
        np.bincount(node_idx, minlength=len(depths))
    )


def _sample_points(
    df: DataFrame, id_col: str, features: Sequence[str], size: int, seed: int
) -> np.ndarray:
    """Uniformly sample the feature vectors of at most ``size`` ids in a single pass.

    Ids are bucketed by a random key, and the rows with the lowest and highest key in each bucket are kept.
    """
    keyed = df.select(
        *features, SeededRandom(id_col, seed).bits("isolation").alias("_lot")
    )
    extremes = [
        F.struct(
            agg("_lot").alias("lot"),
            to_vector([agg_by(name, "_lot") for name in features]).alias("point"),
        )
        for agg, agg_by in ((F.min, F.min_by), (F.max, F.max_by))
    ]
    buckets = keyed.groupBy(F.pmod("_lot", F.lit(size // 2))).agg(
        F.array_distinct(F.array(*extremes)).alias("ends")
    )
    sample = buckets.select(F.inline("ends")).toArrow().sort_by("lot")
    return as_matrix(sample["point"]) if len(sample) else np.empty((0, len(features)))


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest trained on ``features``.

    ``typical`` is the expected path length summed over all trees. Rows that score above ``threshold`` are anomalies.
    A forest trained on fewer than two rows has no trees and no threshold.
    """

    features: Sequence[str]
    trees: Sequence[Tree]
    typical: float
    threshold: float | None = None

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        id_col: str,
        features: Sequence[str],
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = DEFAULT_SEED,
    ) -> "IsolationForest":
        """Train the trees without setting a threshold.

        By design, each tree uses only ``sample_size`` random rows from a pool of up to ``n_trees * sample_size``.
        """
        pool = _sample_points(
            drop_missing(df, features), id_col, features, n_trees * sample_size, seed
        )
        rng = np.random.default_rng(seed)
        size = min(sample_size, len(pool))
        trees = [
            _build_tree(rng.choice(pool, size, replace=False), rng)
            for _ in range(n_trees if size > 1 else 0)
        ]
        return cls(
            list(features), trees, n_trees * float(_expected_depth(np.array(size)))
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_col: str,
        features: Sequence[str],
        contamination: float = 0.01,
    ) -> "IsolationForest":
        """Train a forest and set its threshold so that a ``contamination`` fraction of the ids scores above it."""
        forest = cls.grow(df, id_col, features)
        scores = forest.score(
            _deduplicate_by_id(drop_missing(df, features), id_col)
        ).select("anomaly_score")
        with staging(df.sparkSession) as stage:
            return forest.calibrated(stage(scores), contamination)

    def calibrated(self, scored: DataFrame, contamination: float) -> "IsolationForest":
        """Return a copy whose threshold is the exact ``1 - contamination`` quantile of the given scores."""
        (threshold,) = column_quantiles(scored, ["anomaly_score"], [1 - contamination])[
            "anomaly_score"
        ]
        return replace(self, threshold=threshold)

    def score(self, df: DataFrame) -> DataFrame:
        """Drop rows with missing features and add an ``anomaly_score`` from 0 to 1, or NULL if there are no trees."""
        trees, expected_length = self.trees, self.typical

        @F.arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors)
            flat = points.ravel()
            row_offsets = np.arange(len(points)) * points.shape[1]
            total_lengths = 0.0
            for levels, path_lengths in trees:
                node_idx = 0
                for feature, split in levels:
                    node_idx = 2 * node_idx + (
                        flat.take(row_offsets + feature.take(node_idx))
                        > split.take(node_idx)
                    )
                total_lengths += path_lengths.take(node_idx)
            return pa.array(2.0 ** (-total_lengths / expected_length))

        anomaly_score = (
            score(to_vector(self.features)) if trees else F.lit(None).cast("double")
        )
        return drop_missing(df, self.features).withColumn(
            "anomaly_score", anomaly_score
        )

    def flag(self, scored: DataFrame) -> DataFrame:
        """Add ``is_anomaly``, which is true when the score is non-null and above the threshold."""
        return scored.withColumn(
            "is_anomaly",
            F.coalesce(F.col("anomaly_score") > F.lit(self.threshold), F.lit(False)),
        )

    def judge(self, df: DataFrame) -> DataFrame:
        """Score and flag a batch or streaming DataFrame, dropping rows with missing features."""
        return self.flag(self.score(df))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest as a single-row Parquet table."""
        trees = [
            ([(f.tolist(), s.tolist()) for f, s in levels], lengths.tolist())
            for levels, lengths in self.trees
        ]
        row = self.features, trees, self.typical, self.threshold
        write_parquet(create_small_df(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        """Load a forest written by ``save``."""
        features, trees, expected_length, threshold = read_parquet(
            spark, path, _MODEL_SCHEMA
        ).first()
        trees = [
            ([tuple(map(np.array, level)) for level in levels], np.array(lengths))
            for levels, lengths in trees
        ]
        return cls(features, trees, expected_length, threshold)


def _deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    return spread(df.dropDuplicates([id_col]), id_col)


def isolation_forest(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    contamination: float = 0.01,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an ``anomaly_score`` from 0 to 1, and set ``is_anomaly`` for the top ``contamination`` fraction of rows.

    Rows with missing features are dropped and the rest are deduplicated by id. If only one row remains, it gets a
    neutral score of 0.5.
    """
    forest = IsolationForest.grow(df, id_col, features, n_trees, sample_size, seed)
    scored = stage_to_parquet(
        forest.score(_deduplicate_by_id(drop_missing(df, features), id_col)).fillna(
            0.5, ["anomaly_score"]
        )
    )
    return forest.calibrated(scored, contamination).flag(scored)
