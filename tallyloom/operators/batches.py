"""Helpers for processing Arrow batches with NumPy, for the few steps that SQL cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.operators.ordering import Ordered
from tallyloom.session import spread


def to_vector(cols: Sequence[Column | str]) -> Column:
    """Combine numeric columns into a single array of doubles."""
    return F.array(*cols).cast("array<double>")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, mapping NULL to NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of arrays, one per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_ragged(lists: pa.Array) -> list[np.ndarray]:
    """Convert a non-empty column of variable-length arrays to one NumPy array per row."""
    return np.split(
        lists.flatten().to_numpy(zero_copy_only=False),
        np.cumsum(lists.value_lengths())[:-1],
    )


def hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids with the SplitMix64 finaliser, which is collision-free and deterministic across tasks."""
    bits = ids.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def rebatch(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def collect_series(series: Ordered, cols: Sequence[str]) -> DataFrame:
    """Collect each short series into one row with its keys and each of ``cols`` as an array in series order."""
    if series.split:
        raise ValueError("a long series does not fit one row; resample it first")
    partitioned = spread(series.rows, *series.keys)
    points = F.sort_array(
        F.collect_list(F.struct(*dict.fromkeys([*series.order, *cols])))
    )
    groups = (
        partitioned.groupBy(*series.keys)
        .agg(points.alias("_points"))
        .where("size(_points) > 0")
    )
    return groups.select(
        *series.keys, *[F.col(f"_points.{name}").alias(name) for name in cols]
    )


def keyed_schema(series: Ordered, schema: str) -> StructType:
    """Return a schema with the series' key columns followed by the columns in ``schema``."""
    return StructType(
        [*series.rows.select(*series.keys).schema, *StructType.fromDDL(schema)]
    )


def map_series(
    series: Ordered,
    cols: Sequence[str],
    func: Callable[..., Sequence],
    schema: str,
    min_length: int = 1,
) -> DataFrame:
    """Apply a NumPy function to every short series with at least ``min_length`` rows.

    ``func`` takes one array per column in ``cols`` and returns one array per column in ``schema``, with NaN for
    NULL. Thousands of series share an Arrow batch, which avoids the per-group overhead of ``applyInPandas``.
    """
    output_schema = keyed_schema(series, schema)
    arrow_schema = to_arrow_schema(output_schema)
    keys = series.keys

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [
                func(*arrays)
                for arrays in zip(*(as_ragged(batch[name]) for name in cols))
            ]
            series_indices = np.repeat(
                np.arange(len(results)), [len(result[0]) for result in results]
            )
            columns = [batch[key].take(series_indices) for key in keys]
            columns += [
                pa.array(np.concatenate(parts), from_pandas=True)
                for parts in zip(*results)
            ]
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    return (
        collect_series(series, cols)
        .where(F.size(cols[0]) >= min_length)
        .mapInArrow(map_partition, output_schema)
    )
