"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.jobs import SCHEMAS
from tallyloom.session import create_small_df

# Common words and syllables for two synthetic languages.
LANGUAGES = {
    "en": (
        "the of and to a in is that".split(),
        "th er on an re he in ed nd ha tion ing sh wh".split(),
    ),
    "de": (
        "der die und den von zu das mit".split(),
        "sch ung keit ver ge ö ü ß pf tz ach lich au ie".split(),
    ),
}

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "row_print",
    "spans",
    "node",
    "label",
    "mark",
    "range",
    "draw",
    "base",
    "col",
    "a.b",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_text(seed: int, length: int, language: str = "en") -> str:
    rng, (common_words, syllables) = random.Random(seed), LANGUAGES[language]
    return " ".join(
        (
            rng.choice(common_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(length)
    )


def replace_words(text: str, positions: Sequence[int], tag: object = "") -> str:
    return " ".join(
        f"new{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]],
    )


def assert_conflicting_columns_preserved(df: DataFrame, rows: Sequence) -> None:
    assert len(df.columns) == len({name.lower() for name in df.columns})
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def write_corpus(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write every corpus table as Parquet and return the directory. Tables that are not given are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
