"""Reference DuckDB queries over the input tables, used to validate the solar Spark jobs."""

CROSS_CORRELATION = """
WITH days AS (
    SELECT plant_id, row_number() OVER (PARTITION BY plant_id ORDER BY obs_date) AS n,
        avg(irradiance) AS x, avg(output_kwh) AS y
    FROM solar_days WHERE obs_date IS NOT NULL AND NOT isnan(irradiance + output_kwh) GROUP BY plant_id, obs_date
)
SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY correlation DESC, lag_steps) = 1 AS is_peak
FROM (
    SELECT plant_id, (sun.n - energy.n)::INT AS lag_steps, sum(sun.x * energy.y) AS correlation
    FROM days AS sun JOIN days AS energy USING (plant_id) GROUP BY 1, 2
)"""

_HAAR_STEP = """
    SELECT plant_id, n // 2 AS n, (arg_min(x, n) + arg_max(x, n)) / sqrt(2) AS x,
        (arg_min({0}.x, {0}.n) - arg_max({0}.x, {0}.n)) / sqrt(2) AS detail
    FROM {0} GROUP BY 1, 2"""

HAAR_WAVELET = f"""
WITH days AS (
    SELECT plant_id, row_number() OVER (PARTITION BY plant_id ORDER BY obs_date) - 1 AS n, avg(output_kwh) AS x
    FROM solar_days WHERE obs_date IS NOT NULL AND NOT isnan(output_kwh) GROUP BY plant_id, obs_date
),
fine AS ({_HAAR_STEP.format("days")}),
coarse AS ({_HAAR_STEP.format("fine")})
SELECT plant_id, 'd1' AS band, n::INT AS coefficient_no, detail AS coefficient FROM fine
UNION ALL SELECT plant_id, 'd2', n::INT, detail FROM coarse
UNION ALL SELECT plant_id, 'a2', n::INT, x FROM coarse"""
