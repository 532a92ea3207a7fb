-- Nearest-rank median and 85th percentile of speed per link.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
),
ranked AS (
    SELECT link, speed,
           ROW_NUMBER() OVER (PARTITION BY link ORDER BY speed) AS pos,
           COUNT(*) OVER (PARTITION BY link) AS n
    FROM obs WHERE speed IS NOT NULL
),
pct AS (
    SELECT link,
           MIN(speed) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
           MIN(speed) FILTER (WHERE pos = CAST(ceil(0.85 * n) AS BIGINT)) AS p85
    FROM ranked GROUP BY link
)
SELECT o.link, COUNT(o.speed) AS speed_n, ANY_VALUE(p.p50) AS p50, ANY_VALUE(p.p85) AS p85
FROM obs o LEFT JOIN pct p USING (link) GROUP BY o.link
