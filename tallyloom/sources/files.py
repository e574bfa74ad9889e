"""CSV, JSON and Parquet directory I/O. Each writer and its matching reader round-trip data unchanged."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.missing import nan_to_null, quoted, sum_or_zero
from tallyloom.sources import filesystem

Schema = StructType | str

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180: header row, quotes escaped by doubling, and leading/trailing whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Percent-encoding keeps each record on one line. The marker file identifies directories written this way.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
_ESCAPE_MARKER = "_LINE_BREAKS_PERCENT_ENCODED"


def _replace_in_string_columns(
    df: DataFrame, replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    def apply_replacements(name: str) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
            replacements,
            F.col(quoted(name)),
        )

    return df.withColumns(
        {
            name: apply_replacements(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def write_csv(df: DataFrame, path: str, multiline: bool = False) -> None:
    """Overwrite ``path`` with CSV files with headers. NULL is written as an empty field, the empty string as ``""``.

    Line breaks and percent signs in strings are percent-encoded to keep the files splittable. With ``multiline``
    they are left unencoded, for consumers that expect plain RFC 4180.
    """
    output_df = (
        df if multiline else _replace_in_string_columns(df, list(_ESCAPES.items()))
    )
    output_df.write.mode("overwrite").options(
        **CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS, lineSep="\n"
    ).csv(path)
    if not multiline:
        filesystem.write_text(df.sparkSession, f"{path}/{_ESCAPE_MARKER}", "")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers, splitting large files across tasks. Omitting ``schema`` adds an inference pass.

    A type mismatch fails the job, with the malformed record in the error message. ``multiline`` allows raw line
    breaks in quoted fields, but each file is then read by a single task.
    """
    # Spark reads "" as NULL unless nullValue is set, so use a random sentinel that cannot occur in the files.
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    df = nan_to_null(
        spark.read.options(**options).csv(
            path, schema=schema, inferSchema=schema is None
        )
    )
    if filesystem.exists(spark, f"{path}/{_ESCAPE_MARKER}"):
        return _replace_in_string_columns(
            df, [(encoded, char) for char, encoded in reversed(_ESCAPES.items())]
        )
    return df


def _to_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_batch(lines) -> pa.RecordBatch:
        return pa.record_batch({"line": lines})

    yield to_batch(["["])
    started = False
    for batch in batches:
        records = batch.column(0).cast(pa.string())
        if len(records) and not started:
            yield to_batch(records[:1])
            records, started = records[1:], True
        yield to_batch(pc.binary_join_element_wise("", records, ","))
    yield to_batch(["]"])


def write_json(df: DataFrame, path: str, as_arrays: bool = False) -> None:
    """Overwrite ``path`` with JSON Lines files, or with one JSON array per file if ``as_arrays`` is set."""
    options = {**_TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}
    if as_arrays:
        records = df.select(F.to_json(F.struct("*"), options))
        records.mapInArrow(_to_json_array, "line string").write.mode("overwrite").text(
            path
        )
    else:
        df.write.mode("overwrite").options(**options).json(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    as_arrays: bool = False,
) -> DataFrame:
    """Read JSON Lines files, or one JSON array per file if ``as_arrays`` is set. Malformed records fail the job."""
    return nan_to_null(
        spark.read.json(path, schema=schema, multiLine=as_arrays, mode="FAILFAST")
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with Parquet files."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet files as is. Passing a ``schema`` skips schema inference from the file footers."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


FORMATS = {
    "csv": (write_csv, read_csv),
    "json": (write_json, read_json),
    "parquet": (write_parquet, read_parquet),
}


def round_trip(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a DataFrame in one of ``FORMATS`` and read it back with its original schema."""
    write, read = FORMATS[file_format]
    write(df, path)
    return read(df.sparkSession, path, df.schema)


def create_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` to populate ``path`` if it does not exist. Existing data is never modified.

    Output goes to a temporary directory that is renamed on success, so partial output never appears at ``path``.
    """
    if not filesystem.exists(spark, path):
        temp_path = f"{path.rstrip('/')}.{uuid.uuid4().hex}"
        write(temp_path)
        filesystem.rename(spark, temp_path, path)


def load_or_create(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    schema: Schema | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the dataset at ``path``, first writing the result of ``build`` there if it does not exist."""
    write, read = FORMATS[file_format]
    create_if_absent(spark, path, lambda temp_path: write(build(), temp_path))
    return read(spark, path, schema)


def scan_aggregate(
    spark: SparkSession,
    path: str,
    col: str,
    schema: Schema | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Aggregate one column of CSV files of any size into ``n_rows``, ``n_values``, ``total`` and ``mean``."""
    values = nan_to_null(
        read_csv(spark, path, schema, multiline).select(
            F.col(col).cast("double").alias("value")
        )
    )
    return values.agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        sum_or_zero("value").alias("total"),
        F.avg("value").alias("mean"),
    )
