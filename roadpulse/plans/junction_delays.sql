-- Delay per junction and signal group between consecutive link entries of a vehicle.
WITH obs AS (
    SELECT DISTINCT ON (seq) *, CAST(time AS DATE) AS run_day
    FROM raw_positions
    WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
),
previous AS (
    SELECT *, LAG(link) OVER (PARTITION BY run_day, name ORDER BY time, seq) AS last_link FROM obs
),
visits AS (
    SELECT run_day, name, link, time, LEAD(link) OVER w AS next_link, LEAD(time) OVER w AS next_time
    FROM previous WHERE last_link IS DISTINCT FROM link
    WINDOW w AS (PARTITION BY run_day, name ORDER BY time, seq)
),
delays AS (
    SELECT a.to_node AS junction, a.signal_group,
           epoch(v.next_time) - epoch(v.time) - a.length / a.free_flow_speed AS delay
    FROM visits v JOIN road_links a ON v.link = a.link_id JOIN road_links b ON v.next_link = b.link_id
    WHERE a.to_node = b.from_node
)
SELECT junction, signal_group, COUNT(*) AS crossings, SUM(delay) AS total_delay, AVG(delay) AS avg_delay
FROM delays GROUP BY junction, signal_group
