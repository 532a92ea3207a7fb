-- Mean and longest observed time per link visit (visits of two or more observations).
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
),
flagged AS (
    SELECT *, CASE WHEN LAG(link) OVER w IS NULL OR LAG(link) OVER w <> link THEN 1 ELSE 0 END AS starts
    FROM obs WINDOW w AS (PARTITION BY run_day, name ORDER BY time, seq)
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY run_day, name ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS visit
    FROM flagged
),
visits AS (
    SELECT run_day, name, visit, arg_min(seq, (time, seq)) AS first_seq, ANY_VALUE(link) AS link,
           MIN(time) AS entry_time, MAX(time) AS exit_time, COUNT(*) AS observations,
           CAST(epoch(MAX(time)) - epoch(MIN(time)) AS BIGINT) AS seconds
    FROM numbered GROUP BY run_day, name, visit
)
SELECT link, COUNT(*) AS visits, AVG(CAST(seconds AS DOUBLE)) AS avg_seconds, MAX(seconds) AS max_seconds
FROM visits WHERE observations >= 2 GROUP BY link
