"""SQL table I/O. URLs starting with ``jdbc:`` use Spark's JDBC source; anything else is treated as a SQLite file."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.missing import nan_to_null, quoted
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources import sqlite


def _read_jdbc(
    spark: SparkSession, url: str, table: str, partition_col: str | None
) -> DataFrame:
    reader = spark.read.option("preferTimestampNTZ", True)
    df = reader.jdbc(url, table)
    lower_bound, upper_bound = (
        df.agg(F.min(partition_col), F.max(partition_col)).first()
        if partition_col
        else (None, None)
    )
    return (
        df
        if lower_bound is None
        else reader.jdbc(
            url,
            table,
            partition_col,
            lower_bound,
            upper_bound,
            get_shuffle_partitions(spark),
        )
    )


def write_sql(df: DataFrame, url: str, table: str) -> None:
    """Write a DataFrame to a SQL table, overwriting any existing table. NaN is written as NULL."""
    if url.startswith("jdbc:"):
        nan_to_null(df).write.jdbc(url, table, mode="overwrite")
    else:
        sqlite.write(df, url, table)


def read_sql(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType | str | None = None,
    partition_col: str | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from a SQL table, or all columns with their declared types if it is omitted.

    For JDBC sources, an integer ``partition_col`` enables parallel reads.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if url.startswith("jdbc:"):
        df = _read_jdbc(spark, url, table, partition_col)
    else:
        df, schema = sqlite.read(spark, url, table, schema)
    fields = schema or df.schema
    return df.select(
        *[
            F.col(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


def list_tables(spark: SparkSession, url: str) -> list[str]:
    """Return the database's table names, sorted. For JDBC, only the connection's current schema is listed."""
    if not url.startswith("jdbc:"):
        return sorted(sqlite.table_names(spark, url))
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), "%", None
        )
        names = []
        while result_set.next():
            if result_set.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE"):
                names.append(result_set.getString("TABLE_NAME"))
    return sorted(names)
