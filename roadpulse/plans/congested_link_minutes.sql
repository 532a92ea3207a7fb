-- Link-minutes slower than half of free-flow speed (at least 3 speeds).
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
),
g AS (
    SELECT o.link, date_trunc('minute', o.time) AS minute, AVG(CAST(o.speed AS DOUBLE)) AS avg_speed,
           COUNT(o.speed) AS speed_n, ANY_VALUE(r.free_flow_speed) AS free_flow_speed
    FROM obs o JOIN road_links r ON o.link = r.link_id GROUP BY 1, 2
)
SELECT * FROM g WHERE speed_n >= 3 AND avg_speed < 0.5 * free_flow_speed
