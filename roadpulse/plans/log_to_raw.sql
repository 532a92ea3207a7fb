-- Raw telemetry rows the feed of the log decodes to (run start 2025-03-03 10:30:00).
SELECT name, orig AS origin, dest AS destination,
       TIMESTAMP '2025-03-03 10:30:00' + to_seconds(t) AS time, link,
       CAST(x AS FLOAT) AS position, CAST(s AS FLOAT) AS spacing, CAST(v AS FLOAT) AS speed
FROM sim_log
WHERE t >= 0 AND t % 5 = 0 AND (link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end'))
