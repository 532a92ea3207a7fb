-- Names with the longest route distance in the stored period, all ties.
WITH rows_in AS (
    SELECT * FROM raw_positions WHERE time BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-08 23:59:59'
),
ordered AS (
    SELECT name, link, position,
           first_value(position) OVER w AS first_position,
           last_value(position) OVER w AS last_position
    FROM rows_in
    WINDOW w AS (PARTITION BY name ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
per_name AS (
    SELECT name,
           CAST(COUNT(DISTINCT link) + MAX(CASE WHEN link IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS links,
           COUNT(*) AS observations,
           ANY_VALUE(first_position) AS first_position,
           ANY_VALUE(last_position) AS last_position
    FROM ordered GROUP BY name
),
routes AS (
    SELECT *,
           CASE WHEN links = 1 AND observations = 1 THEN 0.0
                WHEN links = 1 THEN CAST(last_position AS DOUBLE) - CAST(first_position AS DOUBLE)
                ELSE (500.0 - CAST(first_position AS DOUBLE)) + (links - 2) * 500.0 + CAST(last_position AS DOUBLE)
           END AS route_distance
    FROM per_name
)
SELECT name, route_distance FROM routes
WHERE route_distance = (SELECT MAX(route_distance) FROM routes)
   OR (SELECT MAX(route_distance) FROM routes) IS NULL
