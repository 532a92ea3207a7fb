-- Rows and platoon-weighted vehicles per link and step.
WITH steps AS (
    SELECT DISTINCT ON (name, t) *
    FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
)
SELECT link, t, COUNT(*) AS rows, CAST(SUM(dn) AS BIGINT) AS vehicles FROM steps GROUP BY link, t
