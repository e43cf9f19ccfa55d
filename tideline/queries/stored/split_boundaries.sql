SELECT table_name, partition_number, p.lo, p.hi, b IS NOT NULL AS is_new, count(player_id) AS row_count
FROM (FROM play_tables, play_stages) p LEFT JOIN play_rows USING (stage, table_name, partition_number)
LEFT JOIN play_due ON b = p.lo
WHERE stage = 'split' GROUP BY ALL
