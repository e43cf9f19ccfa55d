SELECT p.table_name, p.partition_number, p.lo, p.hi, old.partition_number AS old_number,
    count(player_id) AS row_count, count(player_id) FILTER (r.lo IS DISTINCT FROM p.lo) AS rows_moved
FROM (FROM play_tables, play_stages WHERE stage = 'merged') p
JOIN play_ranges old ON old.hi IS NOT DISTINCT FROM p.hi
LEFT JOIN (FROM play_rows WHERE stage = 'given') r ON r.table_name = p.table_name
    AND p.partition_number = greatest(r.partition_number - (SELECT count(*) FROM play_merges), 1)
GROUP BY ALL
