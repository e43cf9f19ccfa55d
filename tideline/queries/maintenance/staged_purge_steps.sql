SELECT unnest(['SWITCH', if(row_count > 0, 'ARCHIVE', 'ARCHIVE EMPTY'), 'TRUNCATE']) AS step_name, *
FROM (
    SELECT table_name, partition_number, p.hi AS boundary, count(player_id) AS row_count
    FROM (FROM play_tables, play_stages) p LEFT JOIN play_rows USING (stage, table_name, partition_number)
    WHERE stage = 'given' AND p.hi < '2024-01-12' GROUP BY ALL
)
UNION ALL BY NAME SELECT unnest(['Start', 'End']) AS step_name
