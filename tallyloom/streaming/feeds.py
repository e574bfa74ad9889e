"""Streaming sources over directories of incoming Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.functions.missing import nan_to_null
from tallyloom.sources import filesystem
from tallyloom.sources.files import create_if_absent
from tallyloom.sources.tables import SCHEMAS, read_table, table_path


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    n_batches: int,
    spool: str,
    batch_bytes: int = 2**36,
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is always streamed in place, so later runs pick up new files. The existing files form roughly
    ``n_batches`` micro-batches, or more if a multi-file batch would exceed ``batch_bytes``. A single-file table
    cannot grow, so it is split once into the ``spool`` directory and replayed from there.
    """
    path = table_path(data_dir, name)
    size_bytes = filesystem.size(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name])
    is_directory = filesystem.is_directory(spark, path)
    marker_file = f"_CUT_FROM_{size_bytes}_BYTES"
    if filesystem.exists(spark, spool) and (
        is_directory or not filesystem.exists(spark, f"{spool}/{marker_file}")
    ):
        raise ValueError(
            f"{path} is no longer the file that this stream replayed; let new files arrive in a folder"
        )
    if is_directory:
        return nan_to_null(
            reader.option(
                "maxBytesPerTrigger", min(size_bytes // n_batches + 1, batch_bytes)
            ).parquet(path)
        )

    def split_into_files(target_dir: str) -> None:
        df = read_table(spark, data_dir, name)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            target_dir
        )
        filesystem.write_text(spark, f"{target_dir}/{marker_file}", "")

    create_if_absent(spark, spool, split_into_files)
    files_per_batch = math.ceil(
        len(filesystem.children(spark, spool))
        / max(n_batches, size_bytes / batch_bytes)
    )
    return nan_to_null(
        reader.option("maxFilesPerTrigger", max(1, files_per_batch)).parquet(spool)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this ``checkpoint_dir``, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
