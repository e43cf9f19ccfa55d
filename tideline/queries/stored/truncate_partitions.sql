SELECT table_name, partition_number, p.hi, coalesce(p.hi < '2024-01-12', false) AS is_truncated,
    count(*) FILTER (NOT is_kept) AS rows_removed, count(*) FILTER (is_kept) AS rows_left
FROM (FROM play_tables, play_stages) p LEFT JOIN play_rows USING (stage, table_name, partition_number)
WHERE stage = 'given' GROUP BY ALL
