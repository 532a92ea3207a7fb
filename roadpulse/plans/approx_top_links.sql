-- Links carrying at least 2% of the step rows, with their share.
WITH steps AS (
    SELECT DISTINCT ON (name, t) *
    FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
),
g AS (SELECT link, COUNT(*) AS n FROM steps GROUP BY link)
SELECT link, n / (SELECT SUM(n) FROM g) AS share_estimate FROM g WHERE n / (SELECT SUM(n) FROM g) >= 0.02
