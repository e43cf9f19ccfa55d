SELECT table_name, partition_number, p.lo, p.hi, count(player_id) AS row_count, min(k) AS min_key, max(k) AS max_key
FROM (FROM play_tables, play_stages) p
LEFT JOIN (FROM play_rows WHERE is_kept) USING (stage, table_name, partition_number)
WHERE stage = 'slid' GROUP BY ALL
