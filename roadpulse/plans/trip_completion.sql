-- Departure, arrival and completion status of every vehicle.
WITH g AS (
    SELECT name,
           MIN(t) FILTER (WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')) AS departed_t,
           MIN(t) FILTER (WHERE link = 'trip_end') AS arrived_t,
           COUNT(DISTINCT t) FILTER (WHERE link = 'waiting_at_origin_node') AS waiting_rows
    FROM sim_log GROUP BY name
)
SELECT *, CASE WHEN arrived_t IS NOT NULL THEN 'completed'
               WHEN departed_t IS NOT NULL THEN 'en_route' ELSE 'not_departed' END AS status
FROM g
