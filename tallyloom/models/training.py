"""Data-parallel training of small networks using local updates and weight averaging (McMahan et al. 2017).

In each epoch, every partition runs Adam on its own rows from the same initial weights, and Spark averages the
results. Each epoch is therefore one job, regardless of the number of mini-batches, and collects one set of weights.
Partitioning depends only on the data, so the same rows and seed produce the same network on any cluster.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.models.networks import Dense, Lstm, Weights
from tallyloom.operators.batches import as_matrix, as_vectors, rebatch, to_vector
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.sampling import dealt, even_partitions
from tallyloom.sources.workspace import checkpoint_df

log = logging.getLogger(__name__)

_ROWS_PER_CHUNK = 100_000
_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-7
# The last bits of a matrix product can vary with a row's position in its batch. Round so equal inputs get equal outputs.
_OUTPUT_DECIMALS = 9


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. An epoch is one pass over all rows, split into ``steps`` mini-batches per partition.

    An epoch counts as a plateau if its relative improvement in the loss on all rows is below ``tolerance``. Each
    plateau divides the learning rate by three. After ``patience`` plateaus, training stops early and returns the best
    weights seen. A warning is logged if ``max_epochs`` is reached first.
    """

    steps: int = 128
    learning_rate: float = 0.01
    tolerance: float = 0.02
    patience: int = 3
    max_epochs: int = 200
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class TrainedNetwork:
    """A network with its weights, input mean (``centre``) and standard deviation (``spread``), and training row count."""

    network: Dense | Lstm
    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    n_rows: int

    def scaled(self, inputs: pa.Array) -> np.ndarray:
        """Standardise inputs for the first layer, imputing missing values with the column mean."""
        return np.nan_to_num((as_matrix(inputs) - self.centre) / self.spread)

    def shaped(self, flat_weights: np.ndarray) -> Weights:
        """Split a flat vector into views with the same shapes as the weights."""
        parts = np.split(
            flat_weights, np.cumsum([part.size for part in self.weights])[:-1]
        )
        return [
            part.reshape(template.shape) for part, template in zip(parts, self.weights)
        ]

    def outputs(self, input_cols: Sequence[str]) -> Column:
        """Return an array column with the network's outputs for each row."""

        @F.arrow_udf("array<double>")
        def forward(vectors: pa.Array) -> pa.Array:
            return as_vectors(
                self.network.outputs(self.weights, self.scaled(vectors)).round(
                    _OUTPUT_DECIMALS
                )
            )

        return forward(to_vector(input_cols))


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    model: TrainedNetwork,
    batch_size: int,
    rate: float,
    seed: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Run Adam on one partition and yield its contribution to the averaged weights.

    The last element is the partition's contribution to the mean loss, measured with the weights before the update.
    """
    params = np.concatenate(model.weights, axis=None)
    weights = model.shaped(params)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    rng, (beta1, beta2) = np.random.default_rng(seed), _ADAM_DECAYS
    n_rows = step = loss = 0
    for chunk in rebatch(batches, _ROWS_PER_CHUNK):
        x = model.scaled(chunk["x"])
        y = as_matrix(chunk["y"])
        loss += model.network.loss(model.weights, x, y) * len(x)
        for batch in np.array_split(
            rng.permutation(len(x)), math.ceil(len(x) / batch_size)
        ):
            gradient = np.concatenate(
                model.network.gradients(weights, x[batch], y[batch]), axis=None
            )
            step = step + 1
            moment1 += (1 - beta1) * (gradient - moment1)
            moment2 += (1 - beta2) * (gradient**2 - moment2)
            params -= (
                rate
                * moment1
                / (1 - beta1**step)
                / (np.sqrt(moment2 / (1 - beta2**step)) + _ADAM_EPSILON)
            )
        n_rows += len(x)
    yield pa.record_batch(
        {
            "place": np.arange(len(params) + 1),
            "share": np.append(params * n_rows, loss) / model.n_rows,
        }
    )


def _run_epochs(
    examples: DataFrame, model: TrainedNetwork, config: TrainingConfig
) -> TrainedNetwork:
    batch_size = math.ceil(model.n_rows / even_partitions(model.n_rows) / config.steps)
    best_model = model
    best_loss = math.inf
    n_plateaus = 0
    for epoch in range(config.max_epochs):
        kwargs = {
            "batch_size": batch_size,
            "rate": config.learning_rate / 3**n_plateaus,
            "seed": [config.seed, epoch],
        }
        updates = examples.mapInArrow(
            partial(_train_partition, model=model, **kwargs),
            "place bigint, share double",
        )
        # Sum as decimals so the result does not depend on summation order.
        total = (
            F.sum(F.col("share").cast("decimal(38, 18)")).cast("double").alias("total")
        )
        *weights, loss = (
            updates.groupBy("place")
            .agg(total)
            .toArrow()
            .sort_by("place")["total"]
            .to_pylist()
        )
        n_plateaus += loss > (1 - config.tolerance) * best_loss
        if loss < best_loss:
            best_model, best_loss = model, loss
        if n_plateaus == config.patience:
            return best_model
        model = replace(model, weights=model.shaped(np.array(weights)))
    log.warning(
        "the loss, %g, was still falling after %d epochs", best_loss, config.max_epochs
    )
    return best_model


def train(
    df: DataFrame,
    input_cols: Sequence[str],
    target_cols: Sequence[str],
    network: Dense | Lstm,
    config: TrainingConfig = TrainingConfig(),
) -> TrainedNetwork:
    """Train a network on all rows with no missing inputs or targets. If there are none, return it untrained."""
    train_df = drop_missing(df, [*input_cols, *target_cols])
    stat_exprs = [
        to_vector([F.coalesce(stat(name), F.lit(0.0)) for name in input_cols])
        for stat in (F.avg, F.stddev_pop)
    ]
    n_rows, *input_stats = train_df.agg(F.count("*"), *stat_exprs).first()
    # Round to single precision to drop the last digits, which depend on summation order.
    mean, stddev = np.array(input_stats, np.float32).astype(float)
    weights = network.initial(np.random.default_rng(config.seed))
    model = TrainedNetwork(
        network, weights, mean, np.where(stddev > 0, stddev, 1.0), n_rows
    )
    if n_rows == 0:
        return model
    examples = dealt(train_df, train_df.columns, n_rows).select(
        to_vector(input_cols).alias("x"), to_vector(target_cols).alias("y")
    )
    return _run_epochs(checkpoint_df(examples), model, config)
