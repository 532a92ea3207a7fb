-- Vehicles entering each link per five-minute window.
WITH entries AS (
    SELECT name, link, MIN(t) AS entry_t FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
    GROUP BY name, link
)
SELECT link, CAST(floor(entry_t / 300) * 300 AS BIGINT) AS window_start, COUNT(DISTINCT name) AS entering
FROM entries GROUP BY 1, 2
