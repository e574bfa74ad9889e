"""Jobs that round-trip tables through other storage formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.cleaning import normalize_labels
from tallyloom.operators.joins import concat, merge_sources
from tallyloom.session import run_concurrently, spread
from tallyloom.sources.databases import read_sql, write_sql
from tallyloom.sources.files import FORMATS, read_json, write_json
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput, stage_to_parquet


def _round_trip_json_arrays(df: DataFrame, path: str) -> DataFrame:
    write_json(df, path, as_arrays=True)
    return stage_to_parquet(read_json(df.sparkSession, path, df.schema, as_arrays=True))


def _round_trip_sql(df: DataFrame, url: str, table: str) -> DataFrame:
    write_sql(df, url, table)
    return read_sql(df.sparkSession, url, table, df.schema)


def merge_three_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Join orders from a CSV export, reviews from JSON arrays and the catalog from an SQL table.

    The catalog is written to an SQLite file in the output directory, unless ``database_url`` is given.
    """
    output = JobOutput(spark, "exchange", out_dir)
    database_url = database_url or output.path("catalog.sqlite")
    orders, reviews, catalog = run_concurrently(
        spark,
        lambda: output.table(
            "orders_csv",
            spread(read_table(spark, data_dir, "retail_orders"), "row_id"),
            "csv",
        ),
        lambda: _round_trip_json_arrays(
            read_table(spark, data_dir, "reviews"), output.path("reviews_json")
        ),
        lambda: _round_trip_sql(
            read_table(spark, data_dir, "product_catalog"),
            database_url,
            "product_catalog",
        ),
    )
    sales = normalize_labels(
        orders.select("order_id", "row_id", "product", "total"), ["product"]
    )
    merged = merge_sources(sales, (catalog, ["product"]), (reviews, ["order_id"]))
    columns = [
        "order_id",
        "row_id",
        "review_id",
        "product",
        "category",
        "unit_cost",
        "total",
        "body",
        "liked",
    ]
    return merged.select(*columns)


def export_three_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the consumers table as CSV, JSON and Parquet, then read the three copies back and return their union."""
    output = JobOutput(spark, "exchange", out_dir)
    consumers = read_table(spark, data_dir, "consumers")
    exports = run_concurrently(
        spark,
        *[partial(output.table, f"consumers_{fmt}", consumers, fmt) for fmt in FORMATS],
    )
    return concat(
        [
            df.select(F.lit(fmt).alias("file_format"), "*")
            for fmt, df in zip(FORMATS, exports)
        ]
    )
