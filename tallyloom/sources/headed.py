"""Read directories of CSV files in which each file has its own header. Large files are split across tasks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import with_pushdown_barrier
from tallyloom.operators.joins import skew_aware_join, checkpoint_with_size
from tallyloom.sources.workspace import stage_to_parquet


def plain_fields(line: Column) -> Column:
    """Split a line on commas, with no quote handling."""
    return F.split(line, ",")


def quoted_fields(line: Column) -> Column:
    """Split a CSV line into fields, allowing commas inside double quotes and unescaping doubled quotes."""

    def unquote(raw_field: Column) -> Column:
        unescaped = F.replace(
            F.substring(raw_field, F.lit(2), F.length(raw_field) - 2),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(raw_field.like('"%"'), unescaped).otherwise(raw_field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit('("(?:[^"]++|"")*+"|[^,]*+),'), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        plain_fields(line)
    )


def read_files_with_headers(
    spark: SparkSession,
    directory: str,
    split_line: Callable[[Column], Column] = quoted_fields,
) -> tuple[DataFrame, DataFrame]:
    """Read a directory recursively and return two DataFrames: the file headers and the non-empty data lines.

    The first has each ``file`` and the column ``names`` from its header. The second has each data ``line`` with its
    ``file``, that file's ``names`` and the parsed ``fields``.
    """
    text_df = spark.read.text(directory, recursiveFileLookup=True)
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("serial")
    ).alias("place")
    lines_df = stage_to_parquet(
        text_df.select(
            F.col("_metadata.file_path").alias("file"),
            position,
            F.col("value").alias("line"),
        )
    )
    header = F.min(F.struct("place", "line"))
    first_blocks = lines_df.filter("place.file_block_start = 0").groupBy("file")
    headers_df, size_bytes = checkpoint_with_size(
        first_blocks.agg(
            header["place"].alias("top"), split_line(header["line"]).alias("names")
        )
    )
    data_df = skew_aware_join(
        lines_df, headers_df, ["file"], table_bytes=size_bytes
    ).filter("place != top AND line != ''")
    return headers_df.drop("top"), data_df.select(
        "file",
        "names",
        "line",
        with_pushdown_barrier(split_line(F.col("line"))).alias("fields"),
    )


def field(name: str) -> Column:
    """Look up a line's field by column name, returning NULL if its file has no such column."""
    return F.get("fields", (F.array_position("names", name) - 1).cast("int"))
