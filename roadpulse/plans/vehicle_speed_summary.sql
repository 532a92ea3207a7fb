-- Speed summary per vehicle and run day.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
SELECT run_day, name, COUNT(*) AS observations, COUNT(speed) AS speed_n,
       AVG(CAST(speed AS DOUBLE)) AS avg_speed, MAX(speed) AS max_speed,
       COUNT(*) FILTER (WHERE speed = 0) AS stopped, COUNT(DISTINCT link) AS links
FROM obs GROUP BY run_day, name
