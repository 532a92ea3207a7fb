-- Partial link statistics merged to one row per (link, time).
SELECT link, time,
       CAST(COALESCE(SUM(vcount), 0) AS BIGINT) AS vcount,
       CASE WHEN SUM(vcount) FILTER (WHERE vspeed IS NOT NULL) > 0
            THEN SUM(vcount * vspeed) FILTER (WHERE vspeed IS NOT NULL) / SUM(vcount) FILTER (WHERE vspeed IS NOT NULL)
       END AS vspeed,
       COUNT(*) AS partials
FROM link_stats GROUP BY link, time
