-- Links with the fewest observations in elapsed seconds 200..500, all ties.
WITH g AS (
    SELECT link, CAST(COALESCE(SUM(vcount), 0) AS BIGINT) AS sum_count
    FROM link_stats WHERE time BETWEEN 200 AND 500 GROUP BY link
)
SELECT link, sum_count FROM g WHERE sum_count = (SELECT MIN(sum_count) FROM g)
