SELECT t.table_name, t.partition_number, count(player_id) AS row_count
FROM (
    SELECT table_name, nullif(max(partition_number) FILTER (stage = 'given') - 1, 0) AS partition_number
    FROM play_tables LEFT JOIN play_rows USING (table_name) GROUP BY ALL
) t LEFT JOIN (FROM play_rows WHERE stage = 'given') USING (table_name, partition_number)
GROUP BY ALL
