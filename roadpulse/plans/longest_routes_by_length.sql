-- Vehicles with the longest route by real link lengths, all ties.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
      AND time BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-08 23:59:59'
),
ends AS (
    SELECT run_day, name,
           arg_min(link, (time, seq)) AS f_link, arg_min(position, (time, seq)) AS f_pos,
           arg_max(link, (time, seq)) AS e_link, arg_max(position, (time, seq)) AS e_pos,
           COUNT(DISTINCT link) AS k
    FROM obs GROUP BY run_day, name
),
mids AS (
    SELECT e.run_day, e.name, SUM(r.length) AS mid_len, COUNT(*) FILTER (WHERE r.length IS NULL) AS unknown
    FROM (SELECT DISTINCT run_day, name, link FROM obs) d
    JOIN ends e ON e.run_day = d.run_day AND e.name = d.name
    LEFT JOIN road_links r ON r.link_id = d.link
    WHERE d.link <> e.f_link AND d.link <> e.e_link
    GROUP BY e.run_day, e.name
),
dist AS (
    SELECT e.run_day, e.name,
           CASE WHEN e.k = 1 THEN CAST(e.e_pos AS DOUBLE) - CAST(e.f_pos AS DOUBLE)
                WHEN COALESCE(m.unknown, 0) = 0
                THEN (f.length - CAST(e.f_pos AS DOUBLE)) + COALESCE(m.mid_len, 0) + CAST(e.e_pos AS DOUBLE)
           END AS distance
    FROM ends e LEFT JOIN mids m ON m.run_day = e.run_day AND m.name = e.name
    LEFT JOIN road_links f ON f.link_id = e.f_link
)
SELECT run_day, name, distance FROM dist
WHERE distance = (SELECT MAX(distance) FROM dist)
