-- Mean observed speed of each network link relative to free-flow speed.
WITH obs AS (
    SELECT DISTINCT ON (seq) * FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
      AND time BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-08 23:59:59'
)
SELECT o.link, COUNT(*) AS observations, AVG(CAST(o.speed AS DOUBLE)) AS avg_speed,
       ANY_VALUE(r.free_flow_speed) AS free_flow_speed,
       AVG(CAST(o.speed AS DOUBLE)) / ANY_VALUE(r.free_flow_speed) AS speed_ratio
FROM obs o JOIN road_links r ON o.link = r.link_id GROUP BY o.link
