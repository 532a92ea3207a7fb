WITH links AS (
  SELECT to_node AS junction, signal_group, lanes, (SELECT count(DISTINCT name) FROM sim_log s WHERE s.link = r.link_id) AS vehicles
  FROM road_links r),
by_group AS (
  SELECT junction, signal_group, CAST(sum(vehicles) AS BIGINT) AS vehicles, max(vehicles / lanes) AS load
  FROM links GROUP BY junction, signal_group)
SELECT *, 20 * count(*) OVER w * CASE WHEN sum(load) OVER w > 0 THEN load / sum(load) OVER w ELSE 1 / count(*) OVER w END AS green_seconds
FROM by_group WINDOW w AS (PARTITION BY junction) QUALIFY count(*) OVER w > 1
