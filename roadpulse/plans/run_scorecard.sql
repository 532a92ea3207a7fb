-- Trips, mean trip time and mean delay per simulator run.
WITH trips AS (
    SELECT run, name, MIN(t) FILTER (link = 'trip_end') - MIN(t) AS seconds FROM run_log GROUP BY run, name
),
free AS (
    SELECT s.run, s.name, SUM(r.length / r.free_flow_speed) AS free
    FROM (SELECT DISTINCT run, name, link FROM run_log) s JOIN road_links r ON s.link = r.link_id
    GROUP BY s.run, s.name
)
SELECT run, COUNT(*) AS vehicles, COUNT(seconds) AS completed, AVG(seconds) AS avg_seconds,
       AVG(seconds - COALESCE(free, 0)) AS avg_delay
FROM trips LEFT JOIN free USING (run, name) GROUP BY run
