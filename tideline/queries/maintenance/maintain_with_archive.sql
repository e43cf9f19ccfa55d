SELECT table_name, place, count(player_id) AS row_count, count(DISTINCT player_id) AS player_count,
    min(k) AS min_key, max(k) AS max_key
FROM (
    SELECT table_name, if(is_kept, 'live', table_name || strftime(hi, '_%Y%m%d_%H%M%S%g')) AS place, player_id, k
    FROM play_rows WHERE stage = 'given'
    UNION ALL SELECT table_name, 'live', NULL, NULL FROM play_tables
) GROUP BY ALL
