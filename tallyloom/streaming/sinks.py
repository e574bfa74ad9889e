"""Idempotent Parquet sinks for ``foreachBatch``. A batch replayed after a failure is applied only once."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem
from tallyloom.sources.files import create_if_absent

_PARTITION_COLUMN = "part"


def _read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table deduplicated on an integer ``key``.

    The table itself is the deduplication state, so there is no watermark and late rows are never dropped.

    Each block of ``ids_per_block`` consecutive keys maps to one of ``n_partitions``, and files are sorted by key. A
    batch scans only the partitions it touches, and within them only the files that overlap its key range.
    """

    path: str
    schema: StructType
    key: str
    ids_per_block: int = 2**18
    n_partitions: int = 4096

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the stored rows, or an empty DataFrame before the first batch."""
        paths = [self.path] if filesystem.exists(spark, self.path) else []
        return _read_parquet_dirs(spark, paths, self.schema).drop(_PARTITION_COLUMN)

    def write(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Append the rows whose key is not already in the table."""
        spark = batch_df.sparkSession
        new_df = batch_df.dropDuplicates([self.key])
        partition_expr = F.expr(
            f"pmod({self.key} DIV {self.ids_per_block}, {self.n_partitions})"
        )
        if existing_dirs := set(filesystem.children(spark, self.path)):
            batch_partitions, min_key, max_key = batch_df.agg(
                F.collect_set(partition_expr), F.min(self.key), F.max(self.key)
            ).first()
            dirs_to_scan = sorted(
                existing_dirs
                & {f"{_PARTITION_COLUMN}={value}" for value in batch_partitions}
            )
            existing_df = _read_parquet_dirs(
                spark, [f"{self.path}/{name}" for name in dirs_to_scan], self.schema
            )
            new_df = new_df.join(
                existing_df.filter(F.col(self.key).between(min_key, max_key)),
                self.key,
                "left_anti",
            )
        # Rebalancing avoids many small files per partition while still splitting partitions too large for one task.
        rebalanced_df = new_df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, self.key).write.parquet(
            self.path, "append", _PARTITION_COLUMN
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read upsert table in which each batch writes only its own rows and existing files are immutable.

    ``combine`` reduces rows to one per key and must give the same result however they were pre-aggregated. The
    combined rows of batches ``first`` to ``last`` form a *run*, a directory named ``batches-<first>-<last>``. Whenever
    ``fan_in`` runs of equal length are complete, they are compacted into one. Both write amplification and the number
    of runs a reader must merge are therefore logarithmic in the number of batches.
    """

    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def _folder(self, first_id: int, last_id: int) -> str:
        return f"{self.path}/batches-{first_id}-{last_id}"

    def _runs(self, spark: SparkSession) -> list[tuple[int, int]]:
        matches = (
            re.fullmatch(r"batches-(\d+)-(\d+)", name)
            for name in filesystem.children(spark, self.path)
        )
        return sorted((int(match[1]), int(match[2])) for match in matches if match)

    def _current(self, spark: SparkSession, start_id: int = 0) -> list[str]:
        """Return the paths of the longest runs that cover each batch from ``start_id`` onward exactly once."""
        paths = []
        for first_id, last_id in dict(self._runs(spark)).items():
            if first_id >= start_id:
                paths.append(self._folder(first_id, last_id))
                start_id = last_id + 1
        return paths

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per key, or an empty DataFrame before the first batch."""
        return self.combine(
            _read_parquet_dirs(spark, self._current(spark), self.schema)
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the paths of runs replaced by compaction. They can be deleted once earlier readers have finished."""
        return sorted(
            {self._folder(*run) for run in self._runs(spark)}
            - set(self._current(spark))
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch as a run unless it already exists, then compact any group of runs that it completes."""
        spark, run_length = batch_df.sparkSession, 1
        create_if_absent(
            spark,
            self._folder(batch_id, batch_id),
            self.combine(batch_df).write.parquet,
        )
        while (batch_id + 1) % (run_length * self.fan_in) == 0:
            run_length *= self.fan_in
        if run_length > 1:
            first_id = batch_id + 1 - run_length
            runs_df = _read_parquet_dirs(
                spark, self._current(spark, first_id), self.schema
            )
            create_if_absent(
                spark,
                self._folder(first_id, batch_id),
                self.combine(runs_df).write.parquet,
            )
