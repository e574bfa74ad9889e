"""DuckDB reference queries over the input tables, used to validate the Spark exchange jobs."""

from tallyloom.plans.sql_fragments import (
    nan_to_null,
    normalize_label_sql,
    table_with_nan_as_null,
)

MERGED_SOURCES = f"""
SELECT order_id, row_id, review_id, product, category, unit_cost, total, body, liked
FROM (SELECT order_id, row_id, {normalize_label_sql("product")} AS product, {nan_to_null("total")} AS total FROM retail_orders)
JOIN reviews USING (order_id) JOIN product_catalog USING (product)"""

REGISTER_COPIES = f"""
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM {table_with_nan_as_null("consumers", "x_km", "y_km")}"""
