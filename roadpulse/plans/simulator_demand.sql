WITH logs AS (
  SELECT CAST(NULL AS BIGINT) AS run, name, dn, t, orig, dest FROM sim_log
  UNION ALL SELECT run, name, dn, t, orig, dest FROM run_log),
vehicles AS (
  SELECT run, name, min(t) AS departure, min_by(dn, t) AS size,
         min_by(orig, t) FILTER (orig IS NOT NULL) AS orig, min_by(dest, t) FILTER (dest IS NOT NULL) AS dest
  FROM logs GROUP BY run, name)
SELECT run, orig, dest, CAST(floor(departure / 30) * 30 AS BIGINT) AS start_t, CAST(floor(departure / 30) * 30 + 30 AS BIGINT) AS end_t,
       CAST(sum(size) AS BIGINT) AS vehicles, sum(size) / 30.0 AS demand
FROM vehicles GROUP BY ALL
