-- Observations and mean speed per link, per signal group and in total.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
SELECT CASE GROUPING(r.signal_group, o.link) WHEN 0 THEN 'link' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       r.signal_group, o.link, COUNT(*) AS observations, AVG(CAST(o.speed AS DOUBLE)) AS avg_speed
FROM obs o JOIN road_links r ON o.link = r.link_id
GROUP BY ROLLUP (r.signal_group, o.link)
