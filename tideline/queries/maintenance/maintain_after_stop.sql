SELECT table_name, if(is_kept, 'live', 'archive') AS place, partition_number, hi,
    count(*) AS row_count, count(DISTINCT player_id) AS player_count
FROM play_rows WHERE stage = if(is_kept, 'slid', 'given') GROUP BY ALL
