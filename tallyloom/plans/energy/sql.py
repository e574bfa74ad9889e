"""DuckDB reference queries over the input tables, used to validate the Spark energy jobs."""

from tallyloom.plans.sql_fragments import (
    is_iqr_outlier_sql,
    quartiles_sql,
    table_with_nan_as_null,
)

_DEMAND_EXPR = "power_kw * (1 + 0.05 * abs(temperature_c - 20))"
_WEEK_END_EXPR = "read_date + (7 - isodow(read_date))::INT"

_READINGS_CTE = f"""
WITH readings AS {table_with_nan_as_null("meter_readings", "power_kw", "temperature_c")},
usable AS (
    SELECT *, read_at::DATE AS read_date FROM readings
    WHERE consumer_id IS NOT NULL AND read_at IS NOT NULL AND power_kw IS NOT NULL
)"""

_SERIES_CTE = f"""{_READINGS_CTE},
series AS (
    SELECT *, row_number() OVER (PARTITION BY consumer_id ORDER BY read_at, reading_id) - 1 AS step
    FROM (SELECT DISTINCT reading_id, consumer_id, read_at, power_kw FROM readings)
    WHERE consumer_id IS NOT NULL AND read_at IS NOT NULL
)"""

_LOADS_CTE = f"""{_READINGS_CTE},
loads AS (SELECT consumer_id, read_date, avg(power_kw) AS power_kw FROM usable GROUP BY ALL)"""

_CALENDAR_CTE = f"""{_READINGS_CTE},
calendar AS (
    SELECT consumer_id, read_date, coalesce(sum(power_kw), 0) AS total_kw, count(power_kw) = 0 AS is_empty
    FROM (
        SELECT consumer_id, unnest(generate_series(min(read_date), max(read_date), INTERVAL 1 DAY))::DATE AS read_date
        FROM usable GROUP BY 1
    ) LEFT JOIN usable USING (consumer_id, read_date) GROUP BY ALL
)"""

DEMAND = f"{_READINGS_CTE} SELECT reading_id, read_at, consumer_id, {_DEMAND_EXPR} AS demand_kw FROM readings"

CACHE_ROWS = f"""{_READINGS_CTE}
SELECT * REPLACE (power_kw::FLOAT AS power_kw), year(read_at)::INT AS read_year, month(read_at)::INT AS read_month,
    1.5 * readings.power_kw + 0.1 * temperature_c AS total_cost
FROM readings"""

POWER_TOTALS = f"""{_READINGS_CTE}
SELECT count(*) AS n_rows, count(power_kw) AS n_values, coalesce(sum(power_kw), 0) AS total_kw, avg(power_kw) AS mean_kw
FROM readings"""

CATEGORY_TOTALS = f"""{_READINGS_CTE}
SELECT year(read_at)::INT AS read_year, month(read_at)::INT AS read_month, category, count(*) AS n_readings,
    coalesce(sum(power_kw), 0) AS total_kw
FROM readings WHERE read_at IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

NETWORK_LOAD = f"""{_READINGS_CTE},
sums AS (
    SELECT read_at::DATE AS read_date, sum(power_kw) AS measured FROM readings
    WHERE read_at IS NOT NULL AND power_kw IS NOT NULL GROUP BY 1
),
days AS (
    SELECT read_date, coalesce(measured, 0) AS total_kw, {_WEEK_END_EXPR} AS week_end,
        fill(measured) OVER (ORDER BY read_date) AS filled_kw, row_number() OVER (ORDER BY read_date) AS day_no,
        count(*) OVER () AS n_days
    FROM (SELECT unnest(generate_series(min(read_date), max(read_date), INTERVAL 1 DAY))::DATE AS read_date FROM sums)
    LEFT JOIN sums USING (read_date)
),
trends AS (
    SELECT *, CASE WHEN n_days >= 14 AND day_no BETWEEN 4 AND n_days - 3
        THEN avg(filled_kw) OVER (ORDER BY read_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend
    FROM days
),
pattern AS (
    SELECT day_no % 7 AS phase, avg(filled_kw - trend) - avg(avg(filled_kw - trend)) OVER () AS seasonal
    FROM trends GROUP BY 1
)
SELECT read_date, total_kw, filled_kw, week_end, avg(filled_kw) OVER (PARTITION BY week_end) AS week_mean,
    day_no % 3 = 1 AS kept, trend, seasonal, filled_kw - trend - seasonal AS residual
FROM trends JOIN pattern ON phase = day_no % 7"""

ABOVE_MEDIANS = f"""{_READINGS_CTE}
SELECT * FROM readings
WHERE power_kw > (SELECT median(power_kw) FROM readings)
    AND temperature_c > (SELECT median(temperature_c) FROM readings)"""

POWER_OUTLIERS = f"""{_READINGS_CTE}
SELECT reading_id, read_at, consumer_id, power_kw,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM readings, {quartiles_sql("power_kw", "readings")} WHERE {is_iqr_outlier_sql("power_kw")}"""

SORT_POSITIONS = f"""{_READINGS_CTE}
SELECT row_number() OVER (ORDER BY power_kw, reading_id) AS sort_position, reading_id, power_kw
FROM readings WHERE power_kw IS NOT NULL"""

CHUNK_EFFICIENCY = f"""{_READINGS_CTE}
SELECT chunk_no, count(*) AS n_rows, min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
    0.9 * avg(power_kw) AS efficiency
FROM (SELECT *, ntile(8) OVER (ORDER BY reading_id)::INT AS chunk_no FROM readings) GROUP BY 1"""

LOAD_BALANCE = f"""{_READINGS_CTE}
SELECT *, avg(load_kw) OVER () AS target_kw, avg(load_kw) OVER () - load_kw AS shift_kw
FROM (
    SELECT consumer_id, avg(power_kw) AS load_kw FROM readings
    WHERE consumer_id IS NOT NULL AND power_kw IS NOT NULL GROUP BY 1
)"""

STORM_IMPACT = f"""{_READINGS_CTE}
SELECT consumer_id, count(*) FILTER (earlier) AS n_before, count(*) FILTER (NOT earlier) AS n_after,
    avg(power_kw) FILTER (earlier) AS mean_before, avg(power_kw) FILTER (NOT earlier) AS mean_after,
    mean_after - mean_before AS change_kw
FROM (SELECT *, read_at < TIMESTAMP '2026-01-15' AS earlier FROM usable) GROUP BY 1"""

DAILY_ENERGY = f"""{_READINGS_CTE}
SELECT consumer_id, read_date, count(*) AS n_samples, 24 / count(*) * sum(power_kw) AS energy_kwh
FROM usable GROUP BY 1, 2"""

DISTRICT_DEMAND = f"""{_READINGS_CTE}
SELECT *, 100 * total_demand / nullif(sum(total_demand) OVER (PARTITION BY year_month), 0) AS month_percent
FROM (
    SELECT district, strftime(read_at, '%Y-%m') AS year_month, count(*) AS n_readings,
        count(*) - count(consumers.consumer_id) AS n_unmatched, count(DISTINCT readings.consumer_id) AS n_consumers,
        sum({_DEMAND_EXPR}) AS total_demand, max({_DEMAND_EXPR}) AS peak_demand
    FROM readings LEFT JOIN consumers ON consumers.consumer_id = readings.consumer_id
    WHERE read_at IS NOT NULL AND {_DEMAND_EXPR} IS NOT NULL GROUP BY 1, 2
)"""

WEEKLY_CONSUMPTION = f"""{_CALENDAR_CTE}
SELECT consumer_id, {_WEEK_END_EXPR} AS week_end, count(*)::INT AS n_days, count(*) FILTER (is_empty)::INT AS n_empty_days,
    avg(total_kw) AS mean_daily_kw
FROM calendar GROUP BY 1, 2"""

DECOMPOSITION = f"""{_CALENDAR_CTE},
trends AS (
    SELECT *, isodow(read_date) AS phase, CASE WHEN count(*) OVER around = 7 THEN avg(total_kw) OVER around END AS trend
    FROM calendar
    WINDOW around AS (PARTITION BY consumer_id ORDER BY read_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY consumer_id) >= 14
),
pattern AS (
    SELECT consumer_id, phase,
        avg(total_kw - trend) - avg(avg(total_kw - trend)) OVER (PARTITION BY consumer_id) AS seasonal
    FROM trends GROUP BY 1, 2
)
SELECT consumer_id, read_date, total_kw, trend, seasonal, total_kw - trend - seasonal AS residual
FROM trends JOIN pattern USING (consumer_id, phase)"""

FILLED_READINGS = f"""{_SERIES_CTE},
around AS (
    SELECT *, last(power_kw IGNORE NULLS) OVER rising AS forward_kw,
        last(power_kw IGNORE NULLS) OVER falling AS backward_kw,
        max(step) FILTER (power_kw IS NOT NULL) OVER rising AS step_before,
        min(step) FILTER (power_kw IS NOT NULL) OVER falling AS step_after
    FROM series
    WINDOW rising AS (PARTITION BY consumer_id ORDER BY step), falling AS (PARTITION BY consumer_id ORDER BY step DESC)
)
SELECT reading_id, consumer_id, read_at, power_kw, forward_kw, backward_kw,
    CASE WHEN step_before < step_after
        THEN (forward_kw * (step_after - step) + backward_kw * (step - step_before)) / (step_after - step_before)
        ELSE forward_kw END AS linear_kw
FROM around"""

EVERY_THIRD_READING = f"""{_SERIES_CTE}
SELECT reading_id, consumer_id, step AS series_position, read_at, power_kw FROM series WHERE step % 3 = 0"""

AUTOCORRELATION = f"""{_SERIES_CTE}
SELECT consumer_id, count(earlier) AS n_pairs,
    CASE WHEN count(DISTINCT earlier) > 1 AND count(DISTINCT power_kw) FILTER (earlier IS NOT NULL) > 1
        THEN corr(earlier, power_kw) END AS autocorrelation
FROM (
    SELECT *, lag(power_kw) OVER (PARTITION BY consumer_id ORDER BY step) AS earlier
    FROM series WHERE power_kw IS NOT NULL
) GROUP BY 1"""

# The window is truncated at lag 200, where the weight is 4e-20, below any comparison tolerance.
FILTERED_POWER = f"""{_SERIES_CTE},
inputs AS (
    SELECT *, if(step = min(step) OVER (PARTITION BY consumer_id), 0, power_kw) AS term
    FROM series WHERE power_kw IS NOT NULL
)
SELECT reading_id, consumer_id, read_at, power_kw,
    list_sum(list_transform(recent, lambda x, i: x * pow(0.8, len(recent) - i))) AS filtered
FROM (SELECT *, list(term) OVER (PARTITION BY consumer_id ORDER BY step ROWS 200 PRECEDING) AS recent FROM inputs)"""

DAILY_LOAD_FEATURES = f"""{_LOADS_CTE}
SELECT *, avg(power_kw) OVER (days ROWS 6 PRECEDING) AS rolling_kw,
    lag(power_kw) OVER days AS power_kw_lag1, lag(power_kw, 7) OVER days AS power_kw_lag7
FROM loads WINDOW days AS (PARTITION BY consumer_id ORDER BY read_date)"""

CHANGE_POINTS = f"""{_LOADS_CTE},
curves AS (
    SELECT consumer_id, count(*) OVER whole::INT AS n_days, read_date AS change_date,
        sum(power_kw) OVER days - count(*) OVER days * avg(power_kw) OVER whole AS peak_cusum,
        avg(power_kw) OVER days AS mean_before,
        avg(power_kw) OVER (days ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS mean_after
    FROM loads WINDOW whole AS (PARTITION BY consumer_id), days AS (PARTITION BY consumer_id ORDER BY read_date)
),
peaks AS (
    SELECT * FROM curves WHERE mean_after IS NOT NULL
    QUALIFY abs(peak_cusum) >= max(abs(peak_cusum)) OVER (PARTITION BY consumer_id) - 1e-9
)
SELECT * FROM peaks QUALIFY change_date = min(change_date) OVER (PARTITION BY consumer_id)"""
