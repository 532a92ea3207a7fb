WITH logs AS (
  SELECT CAST(NULL AS BIGINT) AS run, name, dn, t, link, v FROM sim_log
  UNION ALL SELECT run, name, dn, t, link, v FROM run_log),
steps AS (
  SELECT run, name, t, any_value(link) AS link, any_value(v) AS v, any_value(dn) AS dn FROM (SELECT DISTINCT * FROM logs)
  WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')
  GROUP BY run, name, t),
flagged AS (
  SELECT *, lag(t) OVER w AS pt, lag(v) OVER w AS pv FROM steps WINDOW w AS (PARTITION BY run, name ORDER BY t)),
numbered AS (
  SELECT *, count(*) FILTER (v = 0 AND NOT coalesce(pv = 0 AND t - pt = 5, false)) OVER (PARTITION BY run, name ORDER BY t) AS stop
  FROM flagged),
stops AS (
  SELECT run, name, min(t) AS start_t, max(t) AS end_t, min_by(link, t) AS link FROM numbered WHERE v = 0 GROUP BY run, name, stop),
ahead AS (
  SELECT s.run, s.name, s.start_t, any_value(s.end_t) AS end_t, any_value(s.link) AS link, min_by(n.link, n.t) AS next_link
  FROM stops s JOIN steps n ON n.run IS NOT DISTINCT FROM s.run AND n.name = s.name AND n.t > s.end_t AND n.link <> s.link
  GROUP BY s.run, s.name, s.start_t),
blocked AS (
  SELECT q.run, q.link, q.t FROM (SELECT run, link, t, sum(dn) AS queued FROM steps WHERE v < 2.0 GROUP BY run, link, t) q
  JOIN road_links r ON r.link_id = q.link
  WHERE queued > 0 AND queued >= round(r.length * r.jam_density * r.lanes, 6)),
blockages AS (
  SELECT run, link, min(t) AS blocked_from, max(t) AS blocked_to
  FROM (SELECT *, t - 5 * row_number() OVER (PARTITION BY run, link ORDER BY t) AS island FROM blocked)
  GROUP BY run, link, island)
SELECT a.run, a.name, a.start_t, a.end_t, a.link, a.next_link, b.blocked_from, b.blocked_to,
       least(a.end_t, b.blocked_to) - greatest(a.start_t, b.blocked_from) + 5 AS shared_seconds
FROM ahead a JOIN blockages b ON b.run IS NOT DISTINCT FROM a.run AND b.link = a.next_link
 AND b.blocked_from <= a.end_t AND b.blocked_to >= a.start_t
