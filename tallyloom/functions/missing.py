"""Missing value handling. The library represents missing values as NULL and converts NaN to NULL on input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _is_floating_point(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def all_not_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return true for rows where none of ``cols`` is NULL or NaN. The NULL checks are pushed down to Parquet scans."""
    predicates = [f"{quoted(name)} IS NOT NULL" for name in cols]
    predicates += [
        f"NOT isnan({quoted(name)})" for name in cols if _is_floating_point(df, name)
    ]
    return F.expr(" AND ".join(predicates) or "true")


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the floating-point columns among ``cols`` (all columns by default)."""
    float_cols = [
        name
        for name in (df.columns if cols is None else cols)
        if _is_floating_point(df, name)
    ]
    cleaned = {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    return df.withColumns(cleaned) if cleaned else df


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of NULL for a group with no values."""
    return F.coalesce(F.sum(col), F.lit(0))
