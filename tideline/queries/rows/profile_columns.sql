WITH observed AS (
    SELECT 'wagers' AS table_name, count(*) AS row_count,
        ['wager_id', 'placed_at', 'loaded_at', 'player_id', 'session_id', 'game_code', 'stake', 'payout',
            'channel', 'remark'] AS names,
        [count(wager_id), count(placed_at), count(loaded_at), count(player_id), count(session_id),
            count(game_code), count(stake), count(payout), count(channel), count(remark)] AS filled,
        MAP {'game_code': max(length(game_code)), 'channel': max(length(channel)),
            'remark': max(length(remark))} AS lengths
    FROM wagers
    UNION ALL
    SELECT 'play_sessions', count(*),
        ['session_id', 'player_id', 'started_at', 'ended_at', 'device', 'tags', 'latency_ms', 'client_state'],
        [count(session_id), count(player_id), count(started_at), count(ended_at), count(device),
            count(tags), count(latency_ms), count(client_state)],
        MAP {'client_state': max(octet_length(client_state))}
    FROM play_sessions
    UNION ALL
    SELECT 'ad_impressions', count(*),
        ['impression_id', 'time_key', 'placement_id', 'player_id', 'visible_ms', 'charge'],
        [count(impression_id), count(time_key), count(placement_id), count(player_id), count(visible_ms),
            count(charge)],
        NULL
    FROM ad_impressions
), declared AS (
    SELECT lower(table_name) AS table_name, lower(column_name) AS column_name,
        data_type, max_length, num_precision, num_scale, is_nullable
    FROM catalog_tables t JOIN catalog_columns c USING (table_id)
    WHERE lower(db_name) = 'arcade' AND lower(schema_name) = 'dbo'
    QUALIFY row_number() OVER (PARTITION BY table_id, lower(c.column_name) ORDER BY column_no) = 1
)
SELECT table_name, column_name, list_position(names, column_name)::INT AS column_no,
    data_type, max_length, num_precision, num_scale, is_nullable,
    row_count, row_count - filled[column_no] AS null_count, lengths[column_name]::INT AS longest
FROM (SELECT *, unnest(names) AS column_name FROM observed) LEFT JOIN declared USING (table_name, column_name)
