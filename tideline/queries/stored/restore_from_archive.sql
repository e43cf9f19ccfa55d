SELECT session_id, player_id, started_at, ended_at, latency_ms,
    greatest(partition_number - (SELECT count(*) FROM play_merges), 1)::INT AS partition_number,
    is_expired AS was_archived, device IS NOT NULL AS has_device, device.platform,
    len(tags)::INT AS tag_count, hex(client_state) AS state_hex
FROM placed_sessions
