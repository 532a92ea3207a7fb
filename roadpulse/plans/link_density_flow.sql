-- Density, mean speed and flow per link and simulation step.
WITH steps AS (
    SELECT DISTINCT ON (name, t) *
    FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
),
g AS (
    SELECT s.link, s.t, COUNT(*) AS vehicles, AVG(s.v) AS mean_speed, ANY_VALUE(r.length) AS length
    FROM steps s JOIN road_links r ON s.link = r.link_id GROUP BY s.link, s.t
)
SELECT link, t, vehicles, vehicles * 1000.0 / length AS density, mean_speed,
       vehicles * 1000.0 / length * mean_speed * 3.6 AS flow
FROM g
