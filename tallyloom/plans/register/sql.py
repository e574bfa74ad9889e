"""DuckDB reference queries over the input tables, used to validate the customer register Spark jobs."""

from tallyloom.plans.sql_fragments import WHITESPACE_CHARS, nan_to_null

CATEGORY_INDICATORS = """
SELECT consumer_id, list_transform(levels, lambda level: 'category_' || level) AS indicator_names,
    list_transform(levels, lambda level: (level IS NOT DISTINCT FROM category)::INT) AS indicators
FROM consumers, (SELECT coalesce(list_sort(list_distinct(list(category))), []) AS levels FROM consumers)"""

LABEL_CODES = """
SELECT consumer_id,
    size_class, CASE WHEN size_class IS NOT NULL THEN dense_rank() OVER (ORDER BY size_class) - 1 END AS size_code,
    district, CASE WHEN district IS NOT NULL THEN dense_rank() OVER (ORDER BY district) - 1 END AS district_code
FROM consumers"""

FEATURES = f"""
SELECT consumer_id, annual_kwh, try_cast(annual_kwh::HUGEINT * annual_kwh AS BIGINT) AS annual_kwh_squared,
    {nan_to_null("x_km")} AS x_km, {nan_to_null("y_km")} AS y_km,
    year(connected_at)::INT AS connected_year, month(connected_at)::INT AS connected_month,
    day(connected_at)::INT AS connected_day, (isodow(connected_at) - 1)::INT AS connected_weekday,
    length(full_name)::INT AS name_chars, len(regexp_extract_all(full_name, '[^{WHITESPACE_CHARS}]+'))::INT AS name_words,
    length(address)::INT AS address_chars, len(regexp_extract_all(address, '[^{WHITESPACE_CHARS}]+'))::INT AS address_words
FROM consumers"""

DENSITY_CLUSTERS = """
WITH RECURSIVE points AS (SELECT consumer_id AS id, x_km AS x, y_km AS y FROM consumers WHERE NOT isnan(x_km + y_km)),
pairs AS (
    SELECT a.id, b.id AS other, count(*) OVER (PARTITION BY a.id) >= 5 AS is_core
    FROM points AS a JOIN points AS b ON b.x BETWEEN a.x - 0.2 AND a.x + 0.2
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.1
),
reached(id, origin) AS (
    SELECT id, id FROM pairs WHERE is_core
    UNION
    SELECT pairs.id, origin FROM reached JOIN pairs ON other = reached.id AND is_core AND origin < pairs.id
)
SELECT pairs.id AS consumer_id, is_core, coalesce(min(origin), -1) AS cluster_id
FROM pairs LEFT JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY 1) AS cores ON cores.id = other
GROUP BY 1, 2"""
