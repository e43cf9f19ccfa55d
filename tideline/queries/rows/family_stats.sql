SELECT *, (sum(row_count) OVER (PARTITION BY partition_number))::BIGINT AS family_rows,
    (sum(row_count) OVER (PARTITION BY table_name ORDER BY partition_number))::BIGINT AS rows_through
FROM (
    SELECT table_name, partition_number, p.lo, p.hi, count(player_id) AS row_count, min(k) AS min_key, max(k) AS max_key
    FROM (FROM play_tables, play_stages) p LEFT JOIN play_rows USING (stage, table_name, partition_number)
    WHERE stage = 'given' GROUP BY ALL
)
