"""DuckDB reference queries over the input tables, used to validate the Spark grid jobs."""

_GRAPH_CTE = """
WITH RECURSIVE nodes AS (
    SELECT * FROM (
        SELECT consumer_id AS node_id FROM consumers
        UNION SELECT from_id FROM grid_links UNION SELECT to_id FROM grid_links
    ) WHERE node_id IS NOT NULL
),
neighbours AS (
    SELECT * FROM (
        SELECT from_id AS node_id, to_id AS other FROM grid_links UNION SELECT to_id, from_id FROM grid_links
    ) WHERE node_id != other
)"""

_COMPONENTS_CTE = f"""{_GRAPH_CTE},
components(node_id, component_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM nodes
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM components AS changed JOIN neighbours USING (node_id) JOIN recurring.components AS held ON held.node_id = other
    WHERE changed.component_id < held.component_id GROUP BY 1
)"""

NODE_DEGREES = f"""{_GRAPH_CTE}
SELECT node_id, count(other) AS degree, node_id IN (SELECT consumer_id FROM consumers) AS is_registered,
    (SELECT count(*) FROM nodes) AS n_nodes, (SELECT count(*) // 2 FROM neighbours) AS n_links
FROM nodes LEFT JOIN neighbours USING (node_id) GROUP BY node_id"""

COMPONENTS = f"""{_COMPONENTS_CTE}
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size,
    count(DISTINCT component_id) OVER () = 1 AS grid_is_connected
FROM components"""

ISLAND_BALANCE = f"""{_COMPONENTS_CTE},
loads AS (
    SELECT component_id, load_kw, avg(load_kw) OVER (PARTITION BY component_id) AS target
    FROM components LEFT JOIN (
        SELECT consumer_id AS node_id, avg(power_kw) AS load_kw FROM meter_readings WHERE NOT isnan(power_kw) GROUP BY 1
    ) USING (node_id)
)
SELECT component_id, count(*) AS n_nodes, count(load_kw) AS n_metered, avg(load_kw) AS target_kw,
    max(load_kw) AS peak_kw, sum(abs(load_kw - target)) / 2 AS shift_kw
FROM loads GROUP BY 1"""
