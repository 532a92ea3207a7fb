-- The ten busiest links of the log, ties at the cut included.
WITH steps AS (
    SELECT DISTINCT ON (name, t) *
    FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
),
g AS (SELECT link, COUNT(*) AS observations FROM steps GROUP BY link),
r AS (SELECT link, observations, CAST(RANK() OVER (ORDER BY observations DESC) AS BIGINT) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
