"""DuckDB reference queries for the expected output of the streaming jobs once all input has been processed."""

from tallyloom.plans.energy.sql import DEMAND
from tallyloom.plans.magnetic.sql import SCORED_SAMPLES
from tallyloom.plans.sql_fragments import (
    parse_date_sql,
    nan_to_null,
    normalize_label_sql,
)

DISTINCT_DEMAND = f"SELECT DISTINCT * FROM ({DEMAND})"

DAILY_TOTALS = """
SELECT consumer_id, read_at::DATE AS read_date, count(*) AS n_readings, sum(power_kw) AS total_kw,
    max(power_kw) AS peak_kw
FROM meter_readings WHERE consumer_id IS NOT NULL AND read_at IS NOT NULL AND NOT isnan(power_kw) GROUP BY 1, 2"""

FIRST_ORDERS = f"""
SELECT order_id, row_id, {parse_date_sql("order_date")} AS order_date, {normalize_label_sql("city")} AS city, {normalize_label_sql("product")} AS product,
    recomputed AS total, coalesce(abs(reported - recomputed) > 0.01, false) AS total_was_wrong
FROM (
    SELECT *, {nan_to_null("total")} AS reported,
        {nan_to_null("quantity")} * {nan_to_null("price")} * (1 - coalesce({nan_to_null("discount")}, 0)) AS recomputed
    FROM retail_orders
)
QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)"""

SPIKES = f"SELECT * EXCLUDE (is_spike) FROM ({SCORED_SAMPLES}) WHERE is_spike"
