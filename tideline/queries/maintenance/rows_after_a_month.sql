SELECT table_name, count(*) FILTER (hi < '2024-06-10') AS rows_purged, count(player_id) - rows_purged AS rows_on_disk
FROM play_tables LEFT JOIN (FROM play_rows WHERE stage = 'given') USING (table_name)
GROUP BY table_name
