-- Observations, vehicles and mean speed per run day and link.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
SELECT run_day, link, COUNT(*) AS observations, COUNT(DISTINCT name) AS vehicles,
       AVG(CAST(speed AS DOUBLE)) AS avg_speed
FROM obs GROUP BY 1, 2
