-- Observations decelerating at -3 m/s2 or harder.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
),
acc AS (
    SELECT seq, run_day, name, time, link, speed,
           LAG(time) OVER w AS prev_time, LAG(speed) OVER w AS prev_speed
    FROM obs WINDOW w AS (PARTITION BY run_day, name ORDER BY time, seq)
),
steps AS (
    SELECT *, CAST(epoch(time) - epoch(prev_time) AS BIGINT) AS dt FROM acc WHERE prev_time IS NOT NULL
),
accel AS (
    SELECT *, CASE WHEN speed IS NOT NULL AND prev_speed IS NOT NULL AND dt <> 0
                   THEN (CAST(speed AS DOUBLE) - CAST(prev_speed AS DOUBLE)) / dt END AS accel
    FROM steps
)
SELECT seq, run_day, name, time, link, accel FROM accel WHERE accel <= -3.0
