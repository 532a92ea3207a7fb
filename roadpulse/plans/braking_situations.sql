WITH obs AS (
  SELECT DISTINCT seq, name, time, link, speed, CAST(time AS DATE) AS run_day FROM raw_positions
  WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'),
moves AS (
  SELECT *, lag(speed) OVER w AS before, lag(time) OVER w AS before_time FROM obs WINDOW w AS (PARTITION BY run_day, name ORDER BY time, seq)),
events AS (
  SELECT seq, run_day, link, name, time FROM moves
  WHERE time > before_time AND (CAST(speed AS DOUBLE) - CAST(before AS DOUBLE)) / date_diff('second', before_time, time) <= -3.0),
last_seen AS (
  SELECT e.seq, max(o.time) AS state_time
  FROM events e JOIN obs o ON o.run_day = e.run_day AND o.link = e.link AND o.name <> e.name AND o.time < e.time
  GROUP BY e.seq)
SELECT e.seq, e.link, e.time, l.state_time, count(DISTINCT o.name) AS vehicles, avg(CAST(o.speed AS DOUBLE)) AS avg_speed
FROM events e LEFT JOIN last_seen l ON l.seq = e.seq
LEFT JOIN obs o ON o.run_day = e.run_day AND o.link = e.link AND o.name <> e.name AND o.time = l.state_time
GROUP BY e.seq, e.link, e.time, l.state_time
