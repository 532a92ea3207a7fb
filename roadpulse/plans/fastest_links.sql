-- Links with the highest mean raw speed in the stored period, all ties.
WITH g AS (
    SELECT link, AVG(CAST(speed AS DOUBLE)) AS avg_speed
    FROM raw_positions WHERE time BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-08 23:59:59' GROUP BY link
)
SELECT link, avg_speed FROM g
WHERE avg_speed = (SELECT MAX(avg_speed) FROM g) OR (SELECT MAX(avg_speed) FROM g) IS NULL
