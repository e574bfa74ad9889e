"""Gaussian hidden Markov models, one per short series (Rabiner 1989).

The recursions are sequential in time, so fitting is vectorized across the series of a batch. Arrays are indexed by
(step, state, series), and shorter series are padded with masked steps that do not affect the likelihood.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.batches import (
    as_ragged,
    as_vectors,
    keyed_schema,
    collect_series,
)
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.series import FLOAT_TOLERANCE

_SERIES_PER_FIT = 512
_CONVERGENCE_TOLERANCE = 0.01
# The variance floor (a fraction of the series' variance) keeps a state from collapsing onto a single value.
# The pseudocount keeps its probability from reaching zero.
_MIN_VARIANCE = 1e-3
_MIN_COUNT = 1e-9


class _Model(NamedTuple):
    mean: np.ndarray
    variance: np.ndarray
    start: np.ndarray
    moves: np.ndarray


def _log_density(model: _Model, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return (
        -0.5
        * (np.log(2 * np.pi * model.variance) + (x - model.mean) ** 2 / model.variance)
        * mask
    )


def _estimate_parameters(
    x: np.ndarray, occupancy: np.ndarray, transitions: np.ndarray
) -> _Model:
    """Estimate maximum-likelihood parameters from state occupancies and expected transition counts (the M-step)."""
    state_counts = occupancy.sum(0) + _MIN_COUNT
    mean = (occupancy * x).sum(0) / state_counts
    variance = np.maximum(
        (occupancy * (x - mean) ** 2).sum(0) / state_counts, _MIN_VARIANCE
    )
    start = occupancy[0] + _MIN_COUNT
    transitions = transitions + _MIN_COUNT
    return _Model(
        mean,
        variance,
        start / start.sum(0),
        transitions / transitions.sum(1, keepdims=True),
    )


def _baum_welch_step(
    model: _Model, x: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, _Model]:
    """Run one Baum-Welch iteration. Return the log-likelihood of ``model`` and an update that is at least as likely."""
    log_density = _log_density(model, x, mask)
    log_max = log_density.max(1, keepdims=True)
    density = np.exp(log_density - log_max)
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    scale = np.empty_like(log_max)
    prior = model.start
    for step in range(len(x)):
        joint = prior * density[step]
        scale[step] = joint.sum(0)
        forward[step] = joint / scale[step]
        prior = (forward[step][:, None] * model.moves).sum(0)
    density /= scale
    for step in range(len(x) - 1, 0, -1):
        backward[step - 1] = (model.moves * (density[step] * backward[step])).sum(1)
    transitions = model.moves * np.einsum(
        "tis,tjs->ijs", forward[:-1], (density * backward * mask)[1:]
    )
    return ((np.log(scale) + log_max) * mask).sum((0, 1)), _estimate_parameters(
        x, forward * backward * mask, transitions
    )


def _fit(
    x: np.ndarray, mask: np.ndarray, n_states: int, max_iterations: int
) -> tuple[np.ndarray, _Model]:
    """Fit standardized series, checking convergence separately for each one.

    States are initialized with means spread around zero and high self-transition probabilities.
    """
    ones = np.ones((n_states, x.shape[2]))
    transmat = 0.8 * np.eye(n_states) + 0.2 / n_states
    model = _Model(
        np.linspace(-0.8, 0.8, n_states)[:, None] * ones,
        ones / 2,
        ones / n_states,
        transmat[:, :, None] * ones,
    )
    log_likelihood, active = np.full(x.shape[2], -np.inf), np.arange(x.shape[2])
    for remaining in reversed(range(max_iterations)):
        active_model = _Model(*(param.take(active, -1) for param in model))
        new_log_likelihood, updated_model = _baum_welch_step(
            active_model, x.take(active, -1), mask.take(active, -1)
        )
        improved = new_log_likelihood - log_likelihood[active] > _CONVERGENCE_TOLERANCE
        log_likelihood[active], active = new_log_likelihood, active[improved]
        if not (remaining and len(active)):
            break
        for param, update in zip(model, updated_model):
            param[..., active] = update[..., improved]
    if len(active):
        logging.getLogger(__name__).warning(
            "%d series still improved after %d iterations", len(active), max_iterations
        )
    return log_likelihood, model


def _viterbi_path(model: _Model, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    log_density = _log_density(model, x, mask)
    log_transitions = np.log(model.moves)
    best_scores = np.log(model.start) + log_density[0]
    state_ids = np.arange(len(model.mean))[:, None]
    backpointers = []
    for step in range(1, len(x)):
        scores = best_scores[:, None] + log_transitions
        backpointers.append(np.where(mask[step], scores.argmax(0), state_ids))
        best_scores = np.where(
            mask[step], scores.max(0) + log_density[step], best_scores
        )
    path = [best_scores.argmax(0)]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1], np.arange(x.shape[2])])
    return np.array(path[::-1])


def _fit_and_decode(
    series: list[np.ndarray], n_states: int, max_iterations: int
) -> list[pa.Array]:
    lengths = np.array([len(values) for values in series])
    means, stds = np.array([(values.mean(), values.std()) for values in series]).T
    is_observed = np.arange(lengths.max()) < lengths[:, None]
    standardized = np.zeros(is_observed.shape)
    standardized[is_observed] = (
        np.concatenate(series) - means.repeat(lengths)
    ) / stds.repeat(lengths)
    x = standardized.T[:, None]
    mask = is_observed.T[:, None]

    log_likelihood, model = _fit(x, mask, n_states, max_iterations)
    state_order = model.mean.argsort(0)
    path = np.take_along_axis(state_order.argsort(0), _viterbi_path(model, x, mask), 0)
    state_params = (
        means + stds * model.mean,
        stds * np.sqrt(model.variance),
        model.start,
        model.moves.diagonal().T,
    )
    return [
        pa.array(lengths, pa.int32()),
        *(
            as_vectors(np.take_along_axis(param, state_order, 0).T)
            for param in state_params
        ),
        pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()), path.T[is_observed].astype(np.int32)
        ),
        pa.array(log_likelihood - lengths * np.log(stds)),
    ]


def fit_hidden_states(
    series: Ordered,
    col: str,
    n_states: int = 2,
    min_length: int = 28,
    max_iterations: int = 500,
) -> DataFrame:
    """Return one row per series with its fitted HMM parameters and most likely sequence of ``states``.

    Constant series and those shorter than ``min_length`` are skipped. States are numbered by ascending mean, and the
    parameter arrays hold one value per state. Fitting stops when the log-likelihood converges. If it reaches
    ``max_iterations`` first, the task logs a warning.
    """
    output_schema = keyed_schema(
        series,
        "n_values int, state_means array<double>, state_stddevs array<double>, start_chances array<double>, "
        "stay_chances array<double>, states array<int>, log_likelihood double",
    )
    keys = list(series.keys)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SERIES_PER_FIT):
                chunk = batch.slice(start, _SERIES_PER_FIT)
                arrays = [
                    *chunk.select(keys).columns,
                    *_fit_and_decode(as_ragged(chunk[col]), n_states, max_iterations),
                ]
                yield pa.record_batch(arrays, names=output_schema.names)

    is_eligible = (F.size(col) >= min_length) & (
        F.array_max(col) - F.array_min(col) > FLOAT_TOLERANCE
    )
    return (
        collect_series(series, [col])
        .filter(is_eligible)
        .mapInArrow(fit_batches, output_schema)
    )
