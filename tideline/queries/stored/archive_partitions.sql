SELECT run_no, table_name, partition_number, table_name || strftime(p.hi, '_%Y%m%d_%H%M%S%g') AS archive_name,
    CASE WHEN count(player_id) = 0 THEN 'ARCHIVE EMPTY' WHEN run_no = 1 THEN 'ARCHIVE'
         ELSE 'ARCHIVE EXISTS' END AS status,
    count(player_id) AS row_count
FROM (FROM play_tables, play_stages, (VALUES (1), (2)) AS runs(run_no)) p
LEFT JOIN play_rows USING (stage, table_name, partition_number)
WHERE stage = 'given' AND p.hi < '2024-01-12' GROUP BY run_no, table_name, partition_number, p.hi
