WITH stored AS (
    SELECT table_name, k::DATE AS part_date, count(*) AS row_count, table_name IN (FROM play_tables) AS is_member
    FROM (
        SELECT table_name, k FROM play_keys
        UNION ALL SELECT 'play_sessions_Empty', started_at FROM play_sessions
        UNION ALL SELECT 'events', ts FROM events
    ) GROUP BY table_name, part_date
), ends AS (
    SELECT max(b) FILTER (b < '2024-01-12') AS tail_end,
        coalesce(max(b) FILTER (b > '2024-07-10' AND NOT is_placeholder), DATE '2024-07-11') AS anchor
    FROM (
        SELECT part_date AS b, part_date = max(part_date) OVER () AND b > DATE '2024-07-10' + 1000 AS is_placeholder
        FROM stored WHERE is_member
    )
)
SELECT table_name, part_date, row_count FROM stored, ends WHERE NOT is_member OR tail_end IS NULL OR part_date >= tail_end
UNION ALL
SELECT table_name, anchor + i::INT, 0 FROM play_tables, ends, range(1, 61) AS steps(i)
WHERE anchor + i::INT <= '2024-09-08'
