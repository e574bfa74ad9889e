"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.tables import SCHEMAS

NAN = float("nan")


def write_table(
    data_dir: Path | str,
    table_name: str,
    rows: Sequence[Sequence],
    file: str | None = None,
) -> str:
    """Write rows to Parquet using the named input table's schema, and return the directory path."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, Path(data_dir) / f"{file or table_name}.parquet")
    return str(data_dir)


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return conn.sql(sql).to_arrow_table()


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Sequence[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Floating-point values may differ by up to `tolerance`."""
    actual_rows = table_to_rows(actual)
    assert len(actual_rows) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, table_to_rows(expected))
