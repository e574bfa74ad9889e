"""Jobs that ingest external files or databases without a predefined schema. The source is never modified."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import parse_finite_number
from tallyloom.operators.joins import concat
from tallyloom.operators.quality import COLUMN_PROFILE_SCHEMA, describe_columns
from tallyloom.session import run_concurrently, create_small_df
from tallyloom.sources.databases import read_sql, list_tables
from tallyloom.sources.headed import field, plain_fields, read_files_with_headers
from tallyloom.sources.workspace import JobOutput

_NULL_VALUES = ("", "NaN")


def _fields(valid_lines: DataFrame) -> DataFrame:
    """Explode lines to one row per field: ``file``, ``column_name``, ``text``, parsed ``number`` and ``is_missing``."""
    pairs = F.arrays_zip(
        F.col("names").alias("column_name"), F.col("fields").alias("text")
    )
    fields = valid_lines.select("file", F.inline(pairs))
    return fields.withColumns(
        {
            "number": parse_finite_number(F.col("text")),
            "is_missing": F.col("text").isin(*_NULL_VALUES),
        }
    )


def _summarize_columns(files: DataFrame, fields: DataFrame) -> DataFrame:
    header_names = files.select(F.explode("names").alias("column_name"))
    n_numeric = F.count("number")
    n_present = F.count_if(~F.col("is_missing"))
    is_numeric = 2 * n_numeric > n_present
    return (
        fields.unionByName(header_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.when(is_numeric, "number").otherwise("text").alias("column_type"),
            F.when(is_numeric, n_numeric).otherwise(n_present).alias("n_values"),
            F.count_if("is_missing").alias("n_missing"),
            F.when(is_numeric, n_present - n_numeric).otherwise(0).alias("n_damaged"),
            F.when(is_numeric, F.sum("number")).alias("total"),
            F.when(is_numeric, F.avg("number")).alias("mean_value"),
        )
    )


def _cast_columns(column_types: dict[str, str]) -> Iterator[Column]:
    """Yield each column cast to its inferred type.

    Spark cannot write column names that differ only in case, so later duplicates are suffixed with commas, which
    cannot occur in a source column name.
    """
    name_counts = Counter()
    for name, dtype in sorted(column_types.items()):
        value = (
            parse_finite_number(field(name))
            if dtype == "number"
            else F.when(~field(name).isin(*_NULL_VALUES), field(name))
        )
        yield value.alias(name + "," * name_counts[name.lower()])
        name_counts[name.lower()] += 1


def import_csv_folder(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    max_columns: int = 10_000,
) -> DataFrame:
    """Load a folder of unquoted CSV files as a typed table, report malformed data, and sum and average each column.

    A column is inferred as numeric if most of its values parse as numbers, ignoring empty strings and ``NaN``. Its
    unparseable values are reported and set to NULL. Files with an empty or duplicate column name are quarantined, as
    are lines with the wrong field count. More than ``max_columns`` distinct column names raises ``ValueError``.
    """
    output, (files, lines) = JobOutput(
        spark, "intake", out_dir
    ), read_files_with_headers(spark, source, plain_fields)
    has_duplicate_names = F.size(F.array_distinct("names")) < F.size("names")
    header_error = F.when(F.array_contains("names", ""), "empty column name").when(
        has_duplicate_names, "repeated column name"
    )
    lines = lines.filter(header_error.isNull())
    field_count_matches = F.size("fields") == F.size("names")
    fields = _fields(lines.filter(field_count_matches))
    summary = output.table(
        "columns", _summarize_columns(files.filter(header_error.isNull()), fields)
    )
    column_types = dict(
        summary.select("column_name", "column_type").take(max_columns + 1)
    )
    if len(column_types) > max_columns:
        raise ValueError(f"the files in {source} name more than {max_columns} columns")

    is_numeric = F.col("column_name").isin(
        [name for name, dtype in column_types.items() if dtype == "number"]
    )
    field_count_error = F.format_string(
        "%d fields for %d columns", F.size("fields"), F.size("names")
    )
    tables = {
        "typed_lines": lines.filter(field_count_matches).select(
            *_cast_columns(column_types) if column_types else ["line"]
        ),
        "quarantined_files": files.select(
            "file", header_error.alias("reason")
        ).dropna(),
        "quarantined_lines": lines.filter(~field_count_matches).select(
            "file", "line", field_count_error.alias("reason")
        ),
        "damaged_fields": fields.filter(is_numeric)
        .filter("number IS NULL AND NOT is_missing")
        .drop("number", "is_missing"),
    }
    output.tables(tables)
    return summary


def import_database(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Copy every table of an SQL database to Parquet, and return column profiles of the copies."""
    output = JobOutput(spark, "database", out_dir)

    def import_table(name: str) -> DataFrame:
        # Table names are arbitrary, so escape everything except alphanumerics and underscores in the directory name.
        escaped_name = "".join(
            char if char.isalnum() or char == "_" else f"-{ord(char):x}-"
            for char in name
        )
        stored = output.table(f"table_{escaped_name}", read_sql(spark, source, name))
        return describe_columns(stored).select(F.lit(name).alias("table_name"), "*")

    profiles = run_concurrently(
        spark, *[partial(import_table, name) for name in list_tables(spark, source)]
    )
    return concat(
        [
            create_small_df(spark, [], f"table_name string, {COLUMN_PROFILE_SCHEMA}"),
            *profiles,
        ]
    )
