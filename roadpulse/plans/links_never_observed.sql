-- Network links without observations in the stored period.
SELECT link_id, from_node, to_node, signal_group FROM road_links
WHERE link_id NOT IN (
    SELECT link FROM raw_positions
    WHERE time BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-08 23:59:59' AND name IS NOT NULL AND link IS NOT NULL AND name <> 'null'
)
