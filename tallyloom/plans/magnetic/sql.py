"""DuckDB reference queries over the input tables, used to validate the magnetometer Spark jobs."""

_SAMPLES_CTE = r"""
WITH fields AS (
    SELECT file_id, line_no, parts[5] AS place, list_transform(
        parts[:4], lambda text: CASE
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END
    ) AS numbers
    FROM (SELECT *, string_split(raw_line, ',') AS parts FROM magnetic_lines) WHERE len(parts) = 5 AND parts[5] != ''
),
samples AS (
    SELECT file_id, line_no, numbers[1] AS time_s, place,
        sqrt(numbers[2] * numbers[2] + numbers[3] * numbers[3] + numbers[4] * numbers[4]) AS magnitude
    FROM fields WHERE list_count(numbers) = 4
),
scored AS (
    SELECT samples.*, CASE WHEN varied THEN abs(magnitude - centre) / deviation END AS z_score,
        coalesce(z_score > 3, false) AS is_spike
    FROM samples, (
        SELECT avg(magnitude) AS centre, stddev_pop(magnitude) AS deviation, min(magnitude) < max(magnitude) AS varied
        FROM samples
    )
)"""

SCORED_SAMPLES = f"{_SAMPLES_CTE} SELECT * FROM scored"

BOX_STATS = f"""{_SAMPLES_CTE},
boxes AS (
    SELECT place, quantile_cont(magnitude, 0.25) AS q1, median(magnitude) AS q2, quantile_cont(magnitude, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM samples GROUP BY 1
)
SELECT place, count(*) AS n_samples, q1, q2, q3,
    least(q1, min(magnitude) FILTER (magnitude >= low)) AS whisker_low,
    greatest(q3, max(magnitude) FILTER (magnitude <= high)) AS whisker_high,
    count(*) FILTER (magnitude < low OR magnitude > high) AS n_outliers
FROM samples JOIN boxes USING (place) GROUP BY place, q1, q2, q3"""

TIMELINE = f"""{_SAMPLES_CTE}
SELECT place, time_s, count(*) AS n_samples, avg(magnitude) AS mean_magnitude, count(*) FILTER (is_spike) AS n_spikes,
    max(magnitude) FILTER (is_spike) AS peak_spike
FROM scored GROUP BY 1, 2"""

HEATMAP = f"""{_SAMPLES_CTE},
cells AS (
    SELECT (cell // 3)::INT AS grid_row, (cell % 3)::INT AS grid_col, [
        'Nursery', 'Lounge', 'Router Shelf',
        NULL, 'Induction Hob', NULL,
        NULL, NULL, 'Transformer Yard'
    ][cell + 1] AS place
    FROM range(9) AS plan(cell)
)
SELECT grid_row, grid_col, place, count(magnitude) AS n_samples, avg(magnitude) AS mean_magnitude
FROM cells LEFT JOIN samples USING (place) GROUP BY ALL"""
