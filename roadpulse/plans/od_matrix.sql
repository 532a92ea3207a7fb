-- Trips and mean trip duration per origin-destination pair.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
),
firsts AS (
    SELECT run_day, name, origin, destination,
           ROW_NUMBER() OVER (PARTITION BY run_day, name ORDER BY time, seq) AS k
    FROM obs
),
trips AS (
    SELECT o.run_day, o.name, CAST(epoch(MAX(o.time)) - epoch(MIN(o.time)) AS BIGINT) AS duration_seconds,
           ANY_VALUE(f.origin) AS origin, ANY_VALUE(f.destination) AS destination
    FROM obs o JOIN firsts f ON f.run_day = o.run_day AND f.name = o.name AND f.k = 1
    GROUP BY o.run_day, o.name
)
SELECT origin, destination, COUNT(*) AS trips, AVG(CAST(duration_seconds AS DOUBLE)) AS avg_duration
FROM trips GROUP BY origin, destination
