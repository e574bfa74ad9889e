"""Projections and filters. None of them shuffles, and all accept streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import CALENDAR_PARTS
from tallyloom.functions.formulas import magnitude
from tallyloom.functions.missing import all_not_missing


def calendar_parts(
    df: DataFrame, col: str, parts: Sequence[str] = ("year", "month"), prefix: str = ""
) -> DataFrame:
    """Add a ``<prefix><part>`` column for each of ``parts``: year, month, day, weekday or period (``yyyy-MM``)."""
    return df.withColumns({prefix + part: CALENDAR_PARTS[part](col) for part in parts})


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Keep the rows whose ``col`` is one of ``values``."""
    return df.filter(F.col(col).isin(list(values)))


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``cols`` (default: all). Unlike ``dropna``, it allows predicate pushdown."""
    return df.filter(all_not_missing(df, df.columns if cols is None else cols))


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep`` (default: all), except those in ``drop``."""
    return (df if keep is None else df.select(*keep)).drop(*drop)


def eval_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column from a Spark SQL expression, such as a tariff formula stored in a config file."""
    return df.withColumn(name, F.expr(expression))


def update_where(df: DataFrame, condition: Column, col: str, value) -> DataFrame:
    """Set ``col`` to a constant or an expression in the rows where ``condition`` is true."""
    return df.withColumn(col, F.when(condition, value).otherwise(F.col(col)))


def downcast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to narrower types. A value that overflows fails the job instead of wrapping around."""

    def checked_cast(name: str, target_type: str) -> Column:
        value = F.col(name)
        overflow_error = F.raise_error(
            F.lit(f"a value of {name} does not fit {target_type}")
        )
        return F.when(
            value.isNotNull(), F.coalesce(value.try_cast(target_type), overflow_error)
        )

    return df.withColumns(
        {name: checked_cast(name, target_type) for name, target_type in types.items()}
    )


def vector_magnitude(
    df: DataFrame, cols: Sequence[str], output_col: str = "magnitude"
) -> DataFrame:
    """Add the magnitude of the vector in ``cols``, unless the source data already includes ``output_col``."""
    return (
        df if output_col in df.columns else df.withColumn(output_col, magnitude(cols))
    )


def per_capita(
    df: DataFrame,
    value_col: str,
    population_col: str,
    name_col: str,
    exclude: Sequence[str] = (),
    output_col: str = "per_capita",
) -> DataFrame:
    """Add a per-capita value, keeping rows with a positive population and a name that is NULL or not in ``exclude``."""
    is_excluded = F.coalesce(F.col(name_col).isin(list(exclude)), F.lit(False))
    return df.filter((F.col(population_col) > 0) & ~is_excluded).withColumn(
        output_col, F.try_divide(value_col, population_col)
    )
