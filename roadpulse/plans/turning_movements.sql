-- Link-to-link movements of the log.
WITH steps AS (
    SELECT DISTINCT ON (name, t) *
    FROM sim_log
    WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
),
flagged AS (
    SELECT name, t, link, CASE WHEN LAG(link) OVER (PARTITION BY name ORDER BY t) IS DISTINCT FROM link THEN 1 ELSE 0 END AS starts
    FROM steps
),
runs AS (
    SELECT *, SUM(starts) OVER (PARTITION BY name ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM flagged
),
collapsed AS (SELECT name, run, ANY_VALUE(link) AS link FROM runs GROUP BY name, run),
moves AS (SELECT name, link AS from_link, LEAD(link) OVER (PARTITION BY name ORDER BY run) AS to_link FROM collapsed)
SELECT from_link, to_link, COUNT(*) AS movements, COUNT(DISTINCT name) AS vehicles
FROM moves WHERE to_link IS NOT NULL GROUP BY from_link, to_link
