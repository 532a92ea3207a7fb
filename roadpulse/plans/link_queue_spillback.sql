-- Minutes in which the queued vehicles of a link fill it, per run.
WITH logs AS (
    SELECT NULL::BIGINT AS run, name, t, link, dn, v FROM sim_log
    UNION ALL SELECT run, name, t, link, dn, v FROM run_log
),
steps AS (SELECT DISTINCT ON (run, name, t) * FROM logs WHERE t % 5 = 0),
queues AS (
    SELECT s.run, s.link, s.t, r.from_node, round(r.length * r.jam_density * r.lanes, 6) AS room,
           COALESCE(SUM(s.dn) FILTER (s.v < 2.0), 0) AS queued
    FROM steps s JOIN road_links r ON s.link = r.link_id GROUP BY ALL
)
SELECT run, link, CAST(floor(t / 60) AS BIGINT) AS minute, from_node, COUNT(*) AS full_steps,
       CAST(MAX(queued) AS BIGINT) AS max_queued, room
FROM queues WHERE queued > 0 AND queued >= room GROUP BY ALL
