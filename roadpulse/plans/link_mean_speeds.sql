-- Every link's mean raw speed in the stored period, ranked.
WITH g AS (
    SELECT link, AVG(CAST(speed AS DOUBLE)) AS avg_speed, COUNT(*) AS observations, COUNT(speed) AS speed_n
    FROM raw_positions WHERE time BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-08 23:59:59' GROUP BY link
)
SELECT link, avg_speed, observations, speed_n,
       CAST(RANK() OVER (ORDER BY avg_speed DESC NULLS LAST) AS BIGINT) AS rank
FROM g
