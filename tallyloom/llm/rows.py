"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import quoted
from tallyloom.session import spread

# Join key for matching results to input rows: the row id and a hash of the text. Neither is ever NULL.
KEY = ["row_id", "row_print"]
KEY_SCHEMA = "row_id bigint, row_print bigint"
NULL_ID_SENTINEL = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing NULL with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def _key(id_col: str, text_col: str) -> list[Column]:
    row_id = F.coalesce(column(id_col).cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return [
        row_id.alias("row_id"),
        F.xxhash64(text_or_empty(text_col)).alias("row_print"),
    ]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``KEY`` columns and ``text`` for every row."""
    return spread(
        docs.select(*_key(id_col, text_col), text_or_empty(text_col).alias("text"))
    )


def pack_row(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and append ``working_cols``, so that their names cannot collide."""
    return df.select(F.struct(*map(column, df.columns)).alias("row"), *working_cols)


def unpack_row(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, which replace any columns of the same name."""
    # Compute the results before unpacking, or a reference to a working column could resolve to an input column.
    computed = df.select("row", *result_cols)
    result_names = computed.columns[1:]
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in map(str.lower, result_names)
    ]
    return computed.select(
        *[F.col("row")[name].alias(name) for name in names], *map(column, result_names)
    )


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Pack the documents with ``pack_row`` and left join ``results``, which must have at most one row per ``KEY``."""
    return pack_row(docs, *_key(id_col, text_col)).join(results, KEY, "left")
