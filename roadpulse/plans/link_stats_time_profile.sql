-- Network-wide load per elapsed second of the stored statistics.
SELECT time, CAST(COALESCE(SUM(vcount), 0) AS BIGINT) AS total_vcount,
       COUNT(DISTINCT link) AS links, COUNT(*) AS partial_rows
FROM link_stats GROUP BY time
