-- One row per seq of the usable raw rows, start markers removed.
SELECT DISTINCT ON (seq) seq, name, origin, destination, time, link, position, spacing, speed
FROM raw_positions
WHERE time IS NOT NULL AND name IS NOT NULL AND name <> 'null'
