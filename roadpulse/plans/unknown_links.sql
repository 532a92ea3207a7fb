-- Telemetry link values that are not network links.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
SELECT link, COUNT(*) AS observations, MIN(time) AS first_time, MAX(time) AS last_time
FROM obs WHERE link NOT IN (SELECT link_id FROM road_links) GROUP BY link
