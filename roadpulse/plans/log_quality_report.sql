-- Per-vehicle quality counts of the trajectory log.
SELECT name, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT t) AS repeated_rows,
       COUNT(*) FILTER (WHERE t < 0 OR t % 5 <> 0) AS off_step_rows,
       COUNT(*) FILTER (WHERE link IN ('waiting_at_origin_node', 'trip_end')) AS off_road_rows,
       COUNT(*) FILTER (WHERE link IS NULL) AS null_link_rows,
       COUNT(*) FILTER (WHERE v IS NULL) AS null_speed_rows,
       COUNT(*) FILTER (WHERE x IS NULL) AS null_position_rows
FROM sim_log GROUP BY name
