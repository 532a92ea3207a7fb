-- Runs of consecutive steps at speed zero.
WITH steps AS (
    SELECT DISTINCT ON (name, t) *
    FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
),
w AS (
    SELECT name, t, link, v, LAG(t) OVER p AS prev_t, LAG(v) OVER p AS prev_v
    FROM steps WINDOW p AS (PARTITION BY name ORDER BY t)
),
flagged AS (
    SELECT *, CASE WHEN v = 0 AND NOT (COALESCE(prev_v = 0, FALSE) AND t - prev_t = 5) THEN 1 ELSE 0 END AS starts
    FROM w
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY name ORDER BY t ROWS UNBOUNDED PRECEDING) AS stop FROM flagged
)
SELECT name, MIN(t) AS start_t, MAX(t) AS end_t, COUNT(*) AS steps, arg_min(link, t) AS link
FROM numbered WHERE v = 0 GROUP BY name, stop
