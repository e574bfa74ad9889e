"""Persist intermediate results and job outputs in shared storage so that they survive executor loss."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.session import run_concurrently, setting
from tallyloom.sources import filesystem
from tallyloom.sources.files import round_trip

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/tallyloom/{spark.sparkContext.applicationId}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Intended for aggregates and iterative state."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and return it with numeric or string aggregates computed in the same pass."""
    # An ``Observation`` would make the session unserializable, and with it every MLlib model that has a summary.
    observed_df = df.observe(
        "figures", *[aggregate.alias(f"_{i}") for i, aggregate in enumerate(aggregates)]
    )
    checkpointed_df = checkpoint_df(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("figures")
    return checkpointed_df, [metrics.get(i) for i in range(len(aggregates))]


def scratch_directory(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the checkpoint directory, deleted on exit."""
    return filesystem.temporary_folder(spark, _get_application_dir(spark))


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later passes benefit from column pruning.

    The files are kept until the application ends. Use ``staging`` for short-lived data.
    """
    spark = df.sparkSession
    return round_trip(
        df,
        f"{filesystem.create_app_temp_dir(spark, _get_application_dir(spark))}/table",
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage_to_parquet`` whose tables are deleted when the context exits.

    Each table's shuffle files are cleaned up as soon as it is written, so a multi-step job uses disk space for only
    one step at a time. Checkpoint or write any result that must outlive the context.
    """
    with scratch_directory(spark) as staging_dir:

        def stage(df: DataFrame) -> DataFrame:
            with setting(
                spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
            ):
                return round_trip(df, f"{staging_dir}/{uuid.uuid4().hex}")

        yield stage


class JobOutput:
    """Write a job's tables and reports to ``out_dir``, or by default to a unique path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = out_dir.rstrip("/") if out_dir else make_unique_path(spark, job)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table, overwriting any previous output of the same name, and read it back."""
        log.info("writing %s", self.path(name))
        return round_trip(df, self.path(name), file_format)

    def tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and read them back."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *[partial(self.table, *item) for item in tables.items()]
                ),
            )
        )

    def report(self, name: str, summary_df: DataFrame) -> None:
        """Collect a summary with a fixed number of rows, log it and save it as ``<name>.json``."""
        report_json = json.dumps(
            [row.asDict() for row in summary_df.collect()],
            ensure_ascii=False,
            default=str,
        )
        log.info("%s: %s", name, report_json)
        filesystem.write_text(self.spark, self.path(f"{name}.json"), report_json)
