"""Schemas and readers for the input tables of the built-in jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.missing import all_not_missing, nan_to_null

SCHEMAS = {
    "retail_orders": (
        "row_id bigint, order_id bigint, order_date string, city string, product string, "
        "quantity double, price double, discount double, rating bigint, total double"
    ),
    "product_catalog": "product string, category string, unit_cost bigint",
    "meter_readings": (
        "reading_id bigint, read_at timestamp_ntz, consumer_id bigint, "
        "power_kw double, temperature_c double, category string"
    ),
    "consumers": (
        "consumer_id bigint, full_name string, email string, address string, category string, size_class string, "
        "district string, annual_kwh bigint, connected_at timestamp_ntz, x_km double, y_km double"
    ),
    "grid_links": "from_id bigint, to_id bigint",
    "solar_days": "plant_id bigint, obs_date date, irradiance double, output_kwh double",
    "magnetic_lines": "file_id bigint, line_no bigint, raw_line string",
    "risk_profiles": (
        "profile_id bigint, volatility double, debt_ratio double, inflation double, liquidity double, "
        "gearing double, margin double, growth double, turnover double, exposure double, maturity double, "
        "risk_score double, defaulted int"
    ),
    "reviews": "review_id bigint, order_id bigint, body string, liked int",
    "lexicon": "word string, is_stop boolean, is_negator boolean, lemma string, polarity double, intensity double",
    "documents": "doc_id bigint, text string",
    "photos": "photo_id bigint, height int, width int, channels int, pixels binary",
    "map_sheets": "sheet_id bigint, geojson string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to NULL.

    Rows with a missing value in any of ``required_columns`` are dropped. Those columns then need no conversion, so
    downstream filters on them are pushed down to the scan.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    optional_columns = [
        column for column in df.columns if column not in required_columns
    ]
    return nan_to_null(
        df.filter(all_not_missing(df, required_columns)), optional_columns
    )
