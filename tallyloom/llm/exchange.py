"""Arrow and shuffle helpers that combine per-partition results without loading them all into a single task."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.rows import KEY
from tallyloom.llm.words import flag_run_starts
from tallyloom.session import setting

Batches = Iterator[pa.RecordBatch]

_SLICE = 4096


def map_arrow_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields the columns of ``schema`` as lists or arrays, which are cast to match."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def map_batches(batches: Batches) -> Batches:
        for columns in func(filter(len, batches)):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(
                    [
                        to_array(*pair)
                        for pair in zip(columns, arrow_schema.types, strict=True)
                    ],
                    arrow_schema,
                )

    return df.mapInArrow(map_batches, spark_schema)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to 16 MiB, unless a single row is larger."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def sum_partition_arrays(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Return the element-wise sum of all arrays of ``size`` values that ``func`` yields across partitions.

    The arrays are shuffled in slices as ``dtype``. Each slice is summed by a single task in double precision, so only
    the final array is collected to the driver.
    """

    def emit_slices(batches: Batches) -> Iterator[Sequence]:
        for array in func(batches):
            flat = array.astype(dtype, copy=False).ravel()
            starts = [
                start
                for start in range(0, size, _SLICE)
                if flat[start : start + _SLICE].any()
            ]
            yield starts, [flat[start : start + _SLICE].tobytes() for start in starts]

    def sum_slices(batches: Batches) -> Iterator[Sequence]:
        sums = defaultdict(float)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] += np.frombuffer(values.as_buffer(), dtype).astype(
                    np.float64
                )
        yield list(sums), [values.tobytes() for values in sums.values()]

    schema = "start int, values binary"
    total = np.zeros(size)
    for start, values in map_arrow_columns(
        map_arrow_columns(df, emit_slices, schema).repartition("start"),
        sum_slices,
        schema,
    ).collect():
        total[start : start + _SLICE] = np.frombuffer(values)
    return total


def flag_local_duplicates(
    fingerprints: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices to emit for ``find_duplicate_fingerprints``, with their ``repeated`` and ``salt`` values.

    Rows whose fingerprint occurs more than once locally are known duplicates. They are salted with their owner id so
    that a very common fingerprint does not skew the shuffle. One row per fingerprint is also emitted unsalted, to
    detect duplicates across tasks.
    """
    order = np.argsort(fingerprints)
    is_first = flag_run_starts(fingerprints[order])
    representatives = order[is_first]
    duplicates = order[~(is_first & np.roll(is_first, -1))]
    indices = np.concatenate([representatives, duplicates])
    repeated = np.arange(len(indices)) >= len(representatives)
    return indices, repeated, owner_ids[indices] * repeated


def find_duplicate_fingerprints(
    texts: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to keyed texts and return the rows whose fingerprint (``mark``) occurs more than once.

    Some rows may be returned twice. ``func`` must yield the columns of ``schema``, followed by the ``repeated`` and
    ``salt`` columns from ``flag_local_duplicates``.
    """
    # Sort so that a retried task sees the same batches and its output is consistent with the first attempt.
    df = map_arrow_columns(
        texts.sortWithinPartitions(*KEY),
        func,
        f"{schema}, repeated boolean, salt bigint",
    )
    occurrences = F.count("*").over(Window.partitionBy("mark", "salt"))
    return (
        df.withColumn("meetings", occurrences)
        .where("repeated OR meetings > 1")
        .drop("repeated", "salt", "meetings")
    )
