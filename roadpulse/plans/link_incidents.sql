WITH obs AS (
  SELECT DISTINCT seq, time, name, link, speed FROM raw_positions
  WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'),
speeds AS (
  SELECT link, time_bucket(INTERVAL 5 minute, time) AS slot, avg(CAST(speed AS DOUBLE)) AS speed
  FROM obs GROUP BY ALL HAVING count(speed) >= 3)
SELECT a.link, a.slot, any_value(a.speed) AS avg_speed, median(b.speed) AS usual_speed, count(*) AS days,
       any_value(a.speed) < 0.5 * median(b.speed) AS incident
FROM speeds a JOIN speeds b ON a.link = b.link AND CAST(a.slot AS TIME) = CAST(b.slot AS TIME) AND a.slot <> b.slot
GROUP BY a.link, a.slot HAVING count(*) >= 3
