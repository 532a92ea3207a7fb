-- Mean speed per signal group and minute.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
SELECT r.signal_group, date_trunc('minute', o.time) AS minute, COUNT(*) AS observations,
       AVG(CAST(o.speed AS DOUBLE)) AS avg_speed
FROM obs o JOIN road_links r ON o.link = r.link_id GROUP BY 1, 2
