-- Total observations, partial rows and distinct elapsed seconds per link.
SELECT link,
       CAST(COALESCE(SUM(vcount), 0) AS BIGINT) AS sum_count,
       COUNT(*) AS partial_rows,
       COUNT(DISTINCT time) AS ticks
FROM link_stats GROUP BY link
