-- Carry-forward state of each vehicle every five seconds.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
),
spans AS (
    SELECT run_day, name, MIN(time) AS t0, MAX(time) AS t1 FROM obs GROUP BY run_day, name
),
instants AS (
    SELECT run_day, name, t0 + to_seconds(k * 5) AS at_time
    FROM spans, range(0, CAST((epoch(t1) - epoch(t0)) / 5 AS BIGINT) + 1) AS r(k)
),
candidates AS (
    SELECT i.run_day, i.name, i.at_time, o.link, o.position, o.speed, o.seq, o.time,
           ROW_NUMBER() OVER (PARTITION BY i.run_day, i.name, i.at_time ORDER BY o.time DESC, o.seq DESC) AS k
    FROM instants i JOIN obs o ON o.run_day = i.run_day AND o.name = i.name AND o.time <= i.at_time
)
SELECT run_day, name, at_time, link, position, speed, seq,
       CAST(epoch(at_time) - epoch(time) AS BIGINT) AS age_seconds
FROM candidates WHERE k = 1
