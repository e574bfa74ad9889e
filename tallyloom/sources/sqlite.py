"""Read and write SQLite database files.

Executors read and write a file on a mounted file system in place. SQLite cannot open a file in HDFS or an object
store, so such a file is downloaded and uploaded in full through the Hadoop file system and opened in memory. It is
limited to ``MAX_IMAGE_BYTES`` and to one writer at a time.
"""

import re
import sqlite3
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from tallyloom.functions.missing import quoted
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources import filesystem

MAX_IMAGE_BYTES = 2**28

# Maps Spark types to SQLite's four storage classes. Dates, timestamps and decimals are stored as text.
_STORAGE_CLASSES = {
    "bigint": "INTEGER",
    "double": "REAL",
    "binary": "BLOB",
    "string": "TEXT",
}
_SPARK_TO_SQLITE_TYPES = {
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMPTZ",
}
# Maps regexes over declared SQLite types to Spark types. The first match wins; the default is string.
_SQLITE_TO_SPARK_TYPES = {
    "INT": "bigint",
    "CHAR|CLOB|TEXT": "string",
    "BLOB": "binary",
    "REAL|FLOA|DOUB|NUMERIC|DECIMAL": "double",
    "BOOL": "boolean",
    "TIMESTAMPTZ": "timestamp",
    "TIMESTAMP|DATETIME": "timestamp_ntz",
    "DATE": "date",
}

_ROWIDS_PER_TASK = 500_000
_ROWS_PER_FETCH = 10_000
_LOCK_TIMEOUT_SECONDS = 3600


def _get_storage_type(data_type: DataType) -> str:
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "bigint"
    if isinstance(data_type, (DoubleType, FloatType)):
        return "double"
    return "binary" if isinstance(data_type, BinaryType) else "string"


def _to_sqlite_type(data_type: DataType) -> str:
    if (type_name := data_type.simpleString()).startswith("decimal"):
        # Without TEXT in the type name, SQLite would round the values to doubles.
        return type_name.replace("decimal", "DECIMAL_TEXT")
    return _SPARK_TO_SQLITE_TYPES.get(
        type_name, _STORAGE_CLASSES[_get_storage_type(data_type)]
    )


def _to_spark_type(sqlite_type: str) -> str:
    if sqlite_type.startswith("DECIMAL_TEXT"):
        return sqlite_type.replace("DECIMAL_TEXT", "decimal")
    return next(
        (
            spark_type
            for pattern, spark_type in _SQLITE_TO_SPARK_TYPES.items()
            if re.search(pattern, sqlite_type.upper())
        ),
        "string",
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _resolve_source(spark: SparkSession, url: str) -> Path | bytes:
    """Return the database's local path, or its contents if SQLite cannot open it directly."""
    if local_path := filesystem.get_local_path(spark, url):
        return Path(local_path)
    if filesystem.size(spark, url) > MAX_IMAGE_BYTES:
        raise ValueError(
            f"{url} is too large to be opened in memory; mount it or use a jdbc: URL"
        )
    return filesystem.read_bytes(spark, url)


def _connect(source: Path | bytes, writing: bool) -> sqlite3.Connection:
    if isinstance(source, Path):
        uri = f"{source.as_uri()}?mode={'rwc' if writing else 'ro'}"
        return sqlite3.connect(
            uri, uri=True, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level=None
        )
    conn = sqlite3.connect(":memory:", isolation_level=None)
    if source:
        # Header bytes 18 and 19 set the journal mode. Reset them, as in-memory databases do not support WAL.
        conn.deserialize(source[:18] + b"\1\1" + source[20:])
    (page_size,) = conn.execute("PRAGMA page_size").fetchone()
    conn.execute(f"PRAGMA max_page_count = {MAX_IMAGE_BYTES // page_size}")
    return conn


@contextmanager
def _transaction(
    source: Path | bytes, writing: bool = False
) -> Iterator[sqlite3.Connection]:
    with closing(_connect(source, writing)) as conn:
        conn.execute("BEGIN IMMEDIATE" if writing else "BEGIN")
        yield conn
        conn.execute("COMMIT")


def _write_in_place(df: DataFrame, db_path: Path, table: str, columns_ddl: str) -> None:
    """Load a staging table and swap it in. Tasks commit their partition ID with their rows, so retries are idempotent."""
    load_id = uuid.uuid4().hex
    placeholders = ", ".join("?" * len(df.columns))
    staging_table = _quote_identifier(f"incoming_{load_id}")
    commits_table = _quote_identifier(f"receipts_{load_id}")

    def insert_partition(rows: Iterator) -> None:
        partition_id = TaskContext.get().partitionId()
        with _transaction(db_path, writing=True) as conn:
            if conn.execute(
                f"INSERT OR IGNORE INTO {commits_table} VALUES (?)", [partition_id]
            ).rowcount:
                conn.executemany(
                    f"INSERT INTO {staging_table} VALUES ({placeholders})", rows
                )

    db_path.parent.mkdir(parents=True, exist_ok=True)
    with _transaction(db_path, writing=True) as conn:
        conn.execute(f"CREATE TABLE {staging_table} ({columns_ddl})")
        conn.execute(f"CREATE TABLE {commits_table} (part INTEGER PRIMARY KEY)")
    df.foreachPartition(insert_partition)
    with _transaction(db_path, writing=True) as conn:
        conn.execute(f"DROP TABLE {commits_table}")
        conn.execute(f"DROP TABLE IF EXISTS {table}")
        conn.execute(f"ALTER TABLE {staging_table} RENAME TO {table}")


def _rewrite_database(df: DataFrame, url: str, table: str, columns_ddl: str) -> None:
    spark = df.sparkSession
    placeholders = ", ".join("?" * len(df.columns))
    existing_db = _resolve_source(spark, url) if filesystem.exists(spark, url) else b""

    def build_image(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_connect(existing_db, writing=True)) as conn:
            conn.executescript(
                f"BEGIN; DROP TABLE IF EXISTS {table}; CREATE TABLE {table} ({columns_ddl})"
            )
            for batch in batches:
                conn.executemany(
                    f"INSERT INTO {table} VALUES ({placeholders})",
                    zip(*batch.to_pydict().values()),
                )
            conn.execute("COMMIT")
            yield pa.record_batch({"image": [conn.serialize()]})

    filesystem.write_bytes(
        spark,
        url,
        bytes(df.repartition(1).mapInArrow(build_image, "image binary").first().image),
    )


def write(df: DataFrame, url: str, table: str) -> None:
    """Write a DataFrame with its column types, overwriting any table of the same name and preserving other tables."""
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {_to_sqlite_type(field.dataType)}"
        for field in df.schema
    )
    storage_df = df.select(
        *[
            F.col(quoted(field.name)).cast(_get_storage_type(field.dataType))
            for field in df.schema
        ]
    )
    storage_df = storage_df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    if local_path := filesystem.get_local_path(df.sparkSession, url):
        _write_in_place(
            storage_df, Path(local_path), _quote_identifier(table), columns_ddl
        )
    else:
        _rewrite_database(storage_df, url, _quote_identifier(table), columns_ddl)


def table_names(spark: SparkSession, url: str) -> list[str]:
    """List the tables in a database, excluding SQLite's internal tables."""
    with _transaction(_resolve_source(spark, url)) as conn:
        rows = conn.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        ).fetchall()
    return [name for (name,) in rows if not name.startswith("sqlite_")]


def read(
    spark: SparkSession, url: str, table: str, schema: StructType | None
) -> tuple[DataFrame, StructType]:
    """Return a table in its storage types, plus ``schema`` or else its declared schema. Each task reads a rowid range."""
    source = _resolve_source(spark, url)
    quoted_table = _quote_identifier(table)
    with _transaction(source) as conn:
        min_rowid = (
            conn.execute(f"SELECT min(rowid) FROM {quoted_table}").fetchone()[0] or 0
        )
        max_rowid = (
            conn.execute(f"SELECT max(rowid) FROM {quoted_table}").fetchone()[0] or 0
        )
        table_info = conn.execute(
            "SELECT name, type FROM pragma_table_info(?)", [table]
        ).fetchall()
    schema = schema or StructType.fromDDL(
        ", ".join(
            f"{quoted(col)} {_to_spark_type(sqlite_type)}"
            for col, sqlite_type in table_info
        )
    )
    storage_types = {
        quoted(field.name): _get_storage_type(field.dataType) for field in schema
    }
    storage_schema = StructType.fromDDL(", ".join(map(" ".join, storage_types.items())))
    select_list = ", ".join(
        f"CAST({col} AS TEXT)" if storage_type == "string" else col
        for col, storage_type in storage_types.items()
    )
    arrow_schema = to_arrow_schema(storage_schema)
    query = f"SELECT {select_list} FROM {quoted_table} WHERE rowid BETWEEN ? AND ?"
    rowid_span = max_rowid - min_rowid + 1
    n_tasks = min(1 + rowid_span // _ROWIDS_PER_TASK, get_shuffle_partitions(spark))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (i for batch in batches for i in batch["id"].to_pylist()):
            with _transaction(source) as conn:
                cursor = conn.execute(
                    query,
                    [
                        min_rowid + rowid_span * task_id // n_tasks,
                        min_rowid + rowid_span * (task_id + 1) // n_tasks - 1,
                    ],
                )
                while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
            read_partition, storage_schema
        ),
        schema,
    )
