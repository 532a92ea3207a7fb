-- Observations and distinct vehicles per link and minute.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
SELECT link, date_trunc('minute', time) AS minute, COUNT(*) AS observations, COUNT(DISTINCT name) AS vehicles
FROM obs GROUP BY 1, 2
