-- Gap to the vehicle ahead per link.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
SELECT link,
       COUNT(*) FILTER (WHERE spacing >= 0) AS leader_n,
       MIN(spacing) FILTER (WHERE spacing >= 0) AS min_spacing,
       AVG(CAST(spacing AS DOUBLE)) FILTER (WHERE spacing >= 0) AS avg_spacing,
       COUNT(*) FILTER (WHERE spacing < 0) AS no_leader
FROM obs GROUP BY link
