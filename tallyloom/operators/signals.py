"""Signal processing on ordered series: AR(1) filtering, the Haar wavelet transform and cross-correlation."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.batches import map_series
from tallyloom.operators.ordering import RANGE_COL, Ordered


def _solve_recurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``_state`` with ``s[i] = _factor[i] * s[i - 1] + _state[i]``, using a recursive-doubling prefix scan."""
    prev_state = 0.0
    for batch in filter(len, batches):
        factor, state = (
            np.array(batch[name], dtype=float) for name in ("_factor", "_state")
        )
        state[0] += factor[0] * prev_state
        stride = 1
        while stride < len(state):
            state[stride:] += factor[stride:] * state[:-stride]
            factor[stride:] *= factor[:-stride]
            stride *= 2
        prev_state = state[-1]
        yield batch.set_column(
            batch.schema.get_field_index("_state"), "_state", pa.array(state)
        )


def _apply_recurrence(
    df: DataFrame, sort_cols: Sequence[str], factor: Column, term: Column
) -> DataFrame:
    """Solve a first-order recurrence within each partition. A factor of 0 resets the state."""
    terms_df = df.withColumns(
        {"_factor": factor, "_state": F.coalesce(term.cast("double"), F.lit(0.0))}
    )
    return (
        terms_df.sortWithinPartitions(*sort_cols)
        .mapInArrow(_solve_recurrence, terms_df.schema)
        .drop("_factor")
    )


def _with_incoming_state(series: Ordered, col: str, alpha: float) -> Ordered:
    """Add ``_incoming``, the filter state entering each chunk. Chunk states also follow a first-order recurrence."""
    steps_to_end = F.row_number().over(series.backward) - 1
    decayed = series.with_columns(
        {
            "_faded": F.col(col) * F.pow(F.lit(alpha), steps_to_end),
            "_opens": F.lead(F.lit(1)).over(series.backward).isNull(),
        }
    )
    chunk_aggs = {
        "_size": F.count("*"),
        "_head": F.sum(F.when(F.col("_opens"), F.col("_faded")).otherwise(0.0)),
        "_rest": F.sum(F.when(~F.col("_opens"), F.col("_faded")).otherwise(0.0)),
    }

    def propagate_state(chunks_df: DataFrame) -> DataFrame:
        has_prev_chunk = F.count("*").over(series.earlier_pieces) > 0
        factor = F.when(has_prev_chunk, F.pow(F.lit(alpha), "_size")).otherwise(0.0)
        term = F.col("_rest") + F.coalesce(
            F.when(has_prev_chunk, F.col("_head")), F.lit(0.0)
        )
        # The number of chunks is bounded, so a single partition is safe.
        end_states_df = _apply_recurrence(
            chunks_df.repartition(1), [*series.keys, RANGE_COL], factor, term
        )
        return end_states_df.withColumn(
            "_incoming", F.last("_state").over(series.earlier_pieces)
        ).drop("_state")

    return decayed.carry(chunk_aggs, propagate_state).drop("_faded", "_opens")


def ar_filter(
    series: Ordered, col: str, output_col: str, alpha: float = 0.8
) -> Ordered:
    """Add the AR(1) filter output ``s[i] = alpha * s[i - 1] + col[i]``, with ``s[0] = 0``. NULLs are treated as 0.

    The result is exact for series of any length: history is never truncated, however small its weight.
    """
    if series.split:
        with_state = _with_incoming_state(series, col, alpha)
    else:
        with_state = series.with_columns({"_incoming": F.lit(None).cast("double")})
    # This window also co-locates each chunk's rows in one partition.
    is_chunk_start = F.row_number().over(series.forward) == 1
    value = F.coalesce(col, F.lit(0.0))
    factor = F.when(is_chunk_start, 0.0).otherwise(float(alpha))
    term = F.when(is_chunk_start, alpha * F.col("_incoming") + value).otherwise(value)
    filtered_df = _apply_recurrence(
        with_state.rows, [*series.piece, *series.order], factor, term
    )
    return series.over(
        filtered_df.drop("_incoming").withColumnRenamed("_state", output_col)
    )


def _haar_step(array_col: str, sign: str) -> str:
    next_value = f"coalesce(get({array_col}, i + 1), {array_col}[i])"
    return f"transform(sequence(0, size({array_col}) - 1, 2), i -> ({array_col}[i] {sign} {next_value}) / {math.sqrt(2)!r}D)"


def haar_wavelet(series: Ordered, col: str, level: int = 2) -> DataFrame:
    """Return the Haar wavelet transform of each series as ``band``, ``coefficient_no`` and ``coefficient``.

    Bands ``d1`` to ``d<level>`` hold the detail coefficients from fine to coarse, and ``a<level>`` the approximation
    coefficients. Odd-length inputs are padded with their last value. Blocks of ``2 ** level`` values are independent,
    so they are processed in parallel.
    """
    numbered_df = series.numbered("_position").rows
    blocks_df = numbered_df.groupBy(
        *series.keys, F.shiftright("_position", level).alias("_block")
    ).agg(F.sort_array(F.collect_list(F.struct("_position", col)))[col].alias("a0"))
    for step in range(1, level + 1):
        approx_col = f"a{step - 1}"
        blocks_df = blocks_df.selectExpr(
            "*",
            f"{_haar_step(approx_col, '+')} AS a{step}",
            f"{_haar_step(approx_col, '-')} AS d{step}",
        )

    band_sizes = {
        **{f"d{step}": 2 ** (level - step) for step in range(1, level + 1)},
        f"a{level}": 1,
    }
    stack_args = ", ".join(
        f"'{band}', _block * {size}, {band}" for band, size in band_sizes.items()
    )
    stacked_df = blocks_df.select(
        *series.keys,
        F.expr(f"stack({len(band_sizes)}, {stack_args}) AS (band, _start, _values)"),
    )
    exploded_df = stacked_df.select(
        *series.keys,
        "band",
        "_start",
        F.posexplode("_values").alias("_place", "coefficient"),
    )
    return exploded_df.select(
        *series.keys, "band", F.expr("_start + _place AS coefficient_no"), "coefficient"
    )


def cross_correlate(
    series: Ordered, x_col: str, y_col: str, max_lag: int | None = None
) -> DataFrame:
    """Return the unnormalised ``correlation``, ``sum(x[n + lag] * y[n])``, for each short series and ``lag_steps``.

    ``is_peak`` flags the maximum, with ties going to the lowest lag. If ``y`` lags ``x``, the peak is at a negative lag.
    """

    def correlate(xs: np.ndarray, ys: np.ndarray) -> tuple:
        lag_limit = len(xs) - 1 if max_lag is None else min(max_lag, len(xs) - 1)
        lags = np.arange(-lag_limit, lag_limit + 1)
        correlations = np.correlate(np.pad(xs, lag_limit), ys, "valid")
        return lags, correlations, lags == lags[correlations.argmax()]

    return map_series(
        series,
        [x_col, y_col],
        correlate,
        "lag_steps int, correlation double, is_peak boolean",
    )
