"""Feature encoding for categorical, timestamp and text columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.functions.dates import CALENDAR_PARTS
from tallyloom.functions.formulas import square
from tallyloom.functions.missing import nan_to_null
from tallyloom.functions.text import words
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.joins import skew_aware_join
from tallyloom.operators.ranking import add_sort_position


def levels(df: DataFrame, col: str) -> list:
    """Return a column's sorted distinct non-missing values, for encodings that need one column per value.

    Like ``pivot``, it fails on more than ``spark.sql.pivotMaxValues`` values. ``label_encode`` has no such limit.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        value
        for (value,) in drop_missing(df.select(col))
        .distinct()
        .orderBy(col)
        .head(max_values + 1)
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{col} has more than {max_values} values; use label_encode or raise spark.sql.pivotMaxValues"
        )
    return values


def indicators(col: str, values: Sequence) -> Column:
    """Return a one-hot array with 1 at the index of the row's value in ``values`` and 0 elsewhere."""
    return F.transform(
        F.lit(list(values)), lambda level: F.col(col).eqNullSafe(level).cast("int")
    )


def one_hot(df: DataFrame, col: str, values: Sequence | None = None) -> DataFrame:
    """Replace ``col`` with one 0/1 column ``<col>_<value>`` for each of ``values`` (default: all its ``levels``).

    Spark column names are case-insensitive, so names that collide ignoring case get trailing underscores.
    """
    used_names = {name.lower() for name in df.columns}
    indicator_cols = []
    for value in levels(df, col) if values is None else values:
        name = f"{col}_{value}"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        indicator_cols.append(F.col(col).eqNullSafe(value).cast("int").alias(name))
    return df.select("*", *indicator_cols).drop(col)


def label_codes(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """Return a column's distinct non-missing values, indexed from 0 in code point order. Supports any cardinality."""
    return add_sort_position(drop_missing(df.select(col)).distinct(), [col], output_col)


def label_encode(df: DataFrame, code_cols: Mapping[str, str]) -> DataFrame:
    """For each ``{label column: code column}``, add the label's index from ``label_codes``. NULL labels map to NULL."""
    encoded = df
    for col, output_col in code_cols.items():
        encoded = skew_aware_join(
            encoded, label_codes(df, col, output_col), [col], "left"
        )
    return encoded


def auto_features(
    df: DataFrame, id_col: str, stems: Mapping[str, str] | None = None
) -> DataFrame:
    """Derive numeric features from every column based on its data type.

    Numeric columns pass through, and integer columns also add their square. Dates and timestamps yield calendar parts.
    Strings yield character and word counts. ``stems`` maps column names to shorter prefixes for the derived features.
    """
    features = []
    for field in df.drop(id_col).schema:
        name, data_type = field.name, field.dataType
        stem = (stems or {}).get(name, name)
        if isinstance(data_type, NumericType):
            features.append(F.col(name))
        if isinstance(data_type, IntegralType):
            features.append(square(name).alias(f"{stem}_squared"))
        elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
            parts = ("year", "month", "day", "weekday")
            features += [
                CALENDAR_PARTS[part](name).alias(f"{stem}_{part}") for part in parts
            ]
        elif isinstance(data_type, StringType):
            features += [
                F.char_length(name).alias(f"{stem}_chars"),
                F.array_size(words(name)).alias(f"{stem}_words"),
            ]
    return nan_to_null(df).select(id_col, *features)
