-- Queued (below 2 m/s) and present vehicles per link and step.
WITH steps AS (
    SELECT DISTINCT ON (name, t) *
    FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
)
SELECT link, t, COUNT(*) AS vehicles, COUNT(*) FILTER (WHERE v < 2.0) AS queued FROM steps GROUP BY link, t
