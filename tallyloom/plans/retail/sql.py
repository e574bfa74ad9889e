"""Reference DuckDB queries over the input tables, used to validate the retail Spark jobs."""

from tallyloom.plans.sql_fragments import (
    parse_date_sql,
    is_iqr_outlier_sql,
    quartiles_sql,
    normalize_label_sql,
    table_with_nan_as_null,
)

_RAW_COLUMNS = (
    "order_id order_date city product quantity price discount rating total".split()
)
_CLEAN_COLUMNS = [*_RAW_COLUMNS, "cum_total", "unit_cost", "price_norm", "order_month"]
_NUMERIC_COLUMNS = _RAW_COLUMNS[4:]
_NORMALIZED_COLUMNS = f"{normalize_label_sql('city')} AS city, {normalize_label_sql('product')} AS product, {parse_date_sql('order_date')} AS order_date"

_ORDERS_CTE = f"""
WITH raw AS {table_with_nan_as_null("retail_orders", "quantity", "price", "discount", "total")},
tidied AS (SELECT * REPLACE ({_NORMALIZED_COLUMNS}) FROM raw)"""

_STAGES_CTE = f"""{_ORDERS_CTE},
imputed AS (
    SELECT raw.* REPLACE (
        coalesce(quantity, usual_quantity) AS quantity, coalesce(discount, usual_discount) AS discount
    )
    FROM raw LEFT JOIN (
        SELECT product, median(quantity) AS usual_quantity, median(discount) AS usual_discount FROM raw GROUP BY 1
    ) USING (product)
),
reconciled AS (
    SELECT * REPLACE ({_NORMALIZED_COLUMNS}, quantity * price * (1 - discount) AS total), total AS reported
    FROM imputed QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
),
inliers AS (
    SELECT reconciled.* FROM reconciled, {quartiles_sql("price", "reconciled")} WHERE {is_iqr_outlier_sql("price")} IS NOT TRUE
),
clean AS (
    SELECT row_id, order_id, order_date, city, product, quantity, price, discount,
        CASE WHEN rating BETWEEN 1 AND 5 THEN rating ELSE usual_rating END::DOUBLE AS rating, total,
        CASE WHEN total IS NOT NULL THEN sum(total) OVER (ORDER BY order_date NULLS LAST, row_id) END AS cum_total,
        unit_cost,
        (price - min(price) OVER ()) / coalesce(nullif(max(price) OVER () - min(price) OVER (), 0), 1) AS price_norm,
        month(order_date)::INT AS order_month
    FROM inliers
    LEFT JOIN (
        SELECT product, median(rating) AS usual_rating FROM inliers WHERE rating BETWEEN 1 AND 5 GROUP BY 1
    ) USING (product)
    LEFT JOIN product_catalog USING (product)
)"""

CLEAN_ORDERS = f"{_STAGES_CTE} SELECT * FROM clean"

CLEANING_AUDIT = f"""{_STAGES_CTE}
SELECT (SELECT count(*) FROM raw) AS raw_rows,
    (SELECT avg(total) FROM raw) AS mean_total_raw,
    (SELECT avg(quantity * price * (1 - discount)) FROM imputed) AS mean_total_imputed,
    (SELECT count(*) - count(DISTINCT order_id) FROM raw) AS repeats_removed,
    (SELECT count(*) FROM reconciled WHERE abs(total - reported) > 0.01) AS wrong_totals,
    (SELECT avg(abs(total - reported)) FROM reconciled) AS mean_total_gap,
    (SELECT count(*) FROM reconciled) - count(*) AS outliers_removed,
    (SELECT avg(rating) FROM inliers) AS mean_rating_before,
    avg(rating) AS mean_rating_after,
    count(*) AS clean_rows,
    avg(CASE WHEN product IN (SELECT product FROM product_catalog) THEN 0 ELSE 100 END) AS unmatched_percent
FROM clean"""

CLEANING_IMPACT = _STAGES_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n_before, (SELECT count({name}) FROM clean) AS n_after,
        avg({name}) AS mean_before, (SELECT avg({name}) FROM clean) AS mean_after
    FROM raw""" for name in _NUMERIC_COLUMNS)

QUALITY_INDEX = _STAGES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows,
        avg({" + ".join(f"({name} IS NULL)::INT" for name in columns)}) / {len(columns)} AS missing_share,
        1 - count(DISTINCT order_id) / nullif(count(*), 0) AS repeated_share,
        1 - (missing_share + repeated_share + 0.05 + 0.05) / 4 AS quality_index
    FROM {stage}"""
    for stage, columns in (("raw", _RAW_COLUMNS), ("clean", _CLEAN_COLUMNS))
)

TOP_CELLS = f"""{_STAGES_CTE},
cells AS (
    SELECT stage, city, product, coalesce(sum(total), 0) AS revenue
    FROM (SELECT 'before' AS stage, * FROM reconciled UNION ALL SELECT 'after', * FROM inliers)
    WHERE city IS NOT NULL AND product IS NOT NULL GROUP BY ALL
)
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY revenue DESC, city, product)::INT AS cell_rank,
    city, product, revenue
FROM cells QUALIFY cell_rank <= 3"""

SALES_HEADLINES = f"""{_STAGES_CTE},
products AS (SELECT product, coalesce(sum(total), 0) AS sold FROM clean WHERE product IS NOT NULL GROUP BY 1),
cities AS (
    SELECT city, max(sold) - min(sold) AS swing
    FROM (
        SELECT city, order_month, coalesce(sum(total), 0) AS sold FROM clean
        WHERE city IS NOT NULL AND order_month IS NOT NULL GROUP BY ALL
    ) GROUP BY 1
)
SELECT (SELECT coalesce(sum(total), 0) FROM clean) AS revenue,
    (
        SELECT order_date FROM clean WHERE cum_total >= (SELECT sum(total) / 2 FROM clean)
        ORDER BY order_date NULLS LAST, row_id LIMIT 1
    ) AS half_revenue_date,
    (SELECT product FROM products ORDER BY sold DESC, product LIMIT 1) AS top_product,
    (SELECT 100 * max(sold) / nullif(sum(sold), 0) FROM products) AS top_product_percent,
    (SELECT city FROM cities ORDER BY swing DESC, city LIMIT 1) AS seasonal_city,
    (SELECT max(swing) FROM cities) AS seasonal_range"""

TOP_CLEAN_PRODUCTS = f"""{_STAGES_CTE}
SELECT row_number() OVER (ORDER BY revenue DESC, product)::INT AS product_rank, *,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_percent
FROM (SELECT product, coalesce(sum(total), 0) AS revenue FROM clean WHERE product IS NOT NULL GROUP BY 1)
QUALIFY product_rank <= 5"""

CORRELATIONS = f"""{_STAGES_CTE},
complete AS (SELECT * FROM clean WHERE price + quantity + discount + rating IS NOT NULL)""" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM complete""" for a in _NUMERIC_COLUMNS[:4] for b in _NUMERIC_COLUMNS[:4]
)

MISSING_VALUES = _ORDERS_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing, 100 * n_missing / count(*) AS missing_percent
    FROM raw HAVING n_missing > 0""" for name in _RAW_COLUMNS)

BEST_MONTH = f"""{_ORDERS_CTE}
SELECT strftime(order_date, '%Y-%m') AS year_month, avg(total) AS mean_total, count(*) AS n_rows
FROM tidied WHERE city IN ('Velmora', 'Ostrelle') AND order_date IS NOT NULL AND total IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

REVENUE_LOST_TO_DUPLICATES = f"""{_ORDERS_CTE}
SELECT city, coalesce(sum(total), 0) AS revenue_before, coalesce(sum(total) FILTER (kept), 0) AS revenue_after,
    coalesce(sum(total) FILTER (NOT kept), 0) AS revenue_removed, count(*) FILTER (NOT kept) AS rows_removed
FROM (SELECT *, row_id = min(row_id) OVER (PARTITION BY order_id) AS kept FROM tidied)
WHERE city IS NOT NULL GROUP BY 1"""

CATALOG_MATCHES = f"""{_ORDERS_CTE}
SELECT tidied.product, CASE WHEN listed.product IS NULL THEN 'left_only' ELSE 'both' END AS match_kind, unit_cost,
    count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM raw) AS rows_percent
FROM tidied LEFT JOIN product_catalog AS listed ON listed.product = tidied.product GROUP BY 1, 2, 3"""

PRODUCT_PROFILE = f"""{_ORDERS_CTE}
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_percent
FROM (
    SELECT product, count(total) AS n_totals, coalesce(sum(total), 0) AS revenue, avg(total) AS mean_total,
        median(total) AS median_total, stddev_samp(total) AS stddev_total
    FROM tidied WHERE product IS NOT NULL GROUP BY 1
)"""

TOP_PRODUCTS = f"""{_ORDERS_CTE},
ranked AS (
    SELECT *, least(row_number() OVER (ORDER BY sold DESC, product), 6)::INT AS product_rank
    FROM (SELECT product, coalesce(sum(total), 0) AS sold FROM tidied WHERE product IS NOT NULL GROUP BY 1)
)
SELECT product_rank, CASE WHEN product_rank = 6 THEN 'other' ELSE min(product) END AS product,
    count(*) AS n_products, sum(sold) AS revenue,
    100 * sum(sold) / (SELECT nullif(sum(sold), 0) FROM ranked) AS revenue_percent
FROM ranked GROUP BY 1"""

CITY_MONTHS = f"""{_ORDERS_CTE},
months AS (
    SELECT city, month(order_date) AS number, coalesce(sum(total), 0) AS sold FROM tidied
    WHERE city IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT city, {", ".join(f"max(sold) FILTER (number = {month}) AS m{month:02d}" for month in range(1, 13))},
    max(sold) - min(sold) AS seasonal_range,
    row_number() OVER (ORDER BY max(sold) - min(sold) DESC, city) = 1 AS most_seasonal
FROM months GROUP BY 1"""

DAILY_REVENUE = f"""{_ORDERS_CTE},
days AS (
    SELECT *, avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS rolling_mean,
        sum(revenue) OVER (ORDER BY order_date) AS running_revenue
    FROM (SELECT order_date, coalesce(sum(total), 0) AS revenue FROM tidied WHERE order_date IS NOT NULL GROUP BY 1)
)
SELECT *, order_date IS NOT DISTINCT FROM (
    SELECT min(order_date) FROM days WHERE running_revenue >= (SELECT sum(revenue) / 2 FROM days)
) AS half_reached
FROM days"""

PRICE_OUTLIERS = f"""{_ORDERS_CTE}
SELECT row_id, price, (price - centre) / nullif(deviation, 0) AS z_score, abs(z_score) > 3 AS by_zscore,
    {is_iqr_outlier_sql("price")} AS by_iqr
FROM raw, {quartiles_sql("price", "raw")}, (SELECT avg(price) AS centre, stddev_pop(price) AS deviation FROM raw)
WHERE by_zscore OR by_iqr"""

COLUMN_STATS = _ORDERS_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n_values, coalesce(sum(x), 0) AS sum_value, avg(x) AS mean_value,
        stddev_samp(x) AS stddev_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS q2,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value, avg(x::FLOAT::DOUBLE - x) AS float32_mean_error
    FROM (SELECT {name}::DOUBLE AS x FROM raw)""" for name in _NUMERIC_COLUMNS)

IMPUTED_NUMBERS = f"""{_ORDERS_CTE}
SELECT row_id, coalesce(quantity, (SELECT avg(quantity) FROM raw)) AS quantity,
    coalesce(price, (SELECT median(price) FROM raw)) AS price,
    raw.quantity IS NULL AS quantity_was_missing, raw.price IS NULL AS price_was_missing
FROM raw"""

_SCALING_FORMULAS = {
    "minmax": "({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ())",
    "std": "({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()",
}
_SCALED_COLUMNS = ", ".join(
    f"if(min({name}) OVER () = max({name}) OVER (), 0 * {name}, {formula.format(name)}) AS {name}_{method}"
    for method, formula in _SCALING_FORMULAS.items()
    for name in ("price", "quantity", "discount")
)
SCALED_FEATURES = f"{_ORDERS_CTE} SELECT row_id, {_SCALED_COLUMNS} FROM raw"

PRICE_LAG_LINES = f"""{_ORDERS_CTE},
pairs AS (
    SELECT *, lag(price) OVER (PARTITION BY product ORDER BY order_date) AS previous
    FROM (
        SELECT product, order_date, avg(price) AS price FROM tidied
        WHERE product IS NOT NULL AND order_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL
    )
)
SELECT product, count(*) AS n_pairs,
    CASE WHEN max(previous) - min(previous) >= 1e-9 THEN regr_slope(price, previous) END AS slope,
    avg(price) - slope * avg(previous) AS intercept, intercept + slope * arg_max(price, order_date) AS next_price
FROM pairs WHERE previous IS NOT NULL GROUP BY 1"""
