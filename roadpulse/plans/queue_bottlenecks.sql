WITH RECURSIVE logs AS (
  SELECT -1 AS run, name, dn, t, link, x, v FROM sim_log
  UNION ALL SELECT run, name, dn, t, link, x, v FROM run_log),
steps AS (SELECT DISTINCT l.* FROM logs l JOIN road_links ON link = link_id WHERE t % 5 = 0),
queues AS (
  SELECT run, t, link, sum(dn) FILTER (v < 2.0) AS queued FROM steps GROUP BY run, t, link HAVING queued > 0),
filled AS (
  SELECT run, t, link FROM queues JOIN road_links ON link = link_id WHERE queued >= round(length * jam_density * lanes, 6)),
front AS (
  SELECT run, t, link, name FROM steps WHERE x IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run, t, link ORDER BY x DESC, name) = 1),
moves AS (
  SELECT f.run, f.t, f.link, min_by(s.link, s.t) AS next
  FROM front f JOIN steps s ON s.run = f.run AND s.name = f.name AND s.t > f.t AND s.link <> f.link
  GROUP BY f.run, f.t, f.link),
passed AS (
  SELECT m.* FROM moves m JOIN queues q USING (run, t, link) JOIN filled f ON f.run = m.run AND f.t = m.t AND f.link = m.next),
-- Every link on the way of a queue; UNION ends circles.
ways AS (
  SELECT run, t, link, link AS via FROM queues
  UNION SELECT w.run, w.t, w.link, p.next FROM ways w JOIN passed p ON p.run = w.run AND p.t = w.t AND p.link = w.via),
-- The way ends at the link that passes nothing on, or in a circle: links that lead back to themselves.
circles AS (
  SELECT DISTINCT p.run, p.t, p.link FROM passed p JOIN ways w ON w.run = p.run AND w.t = p.t AND w.link = p.next AND w.via = p.link),
ends AS (
  SELECT w.run, w.t, w.link, min(w.via) AS bottleneck
  FROM ways w LEFT JOIN passed p ON p.run = w.run AND p.t = w.t AND p.link = w.via
  LEFT JOIN circles c ON c.run = w.run AND c.t = w.t AND c.link = w.via
  WHERE p.link IS NULL OR c.link IS NOT NULL GROUP BY w.run, w.t, w.link)
SELECT nullif(run, -1) AS run, bottleneck, CAST(5 * sum(queued) AS BIGINT) AS wait_seconds,
       CAST(5 * coalesce(sum(queued) FILTER (link = bottleneck), 0) AS BIGINT) AS own_seconds, count(DISTINCT link) AS links
FROM ends JOIN queues USING (run, t, link) GROUP BY run, bottleneck
