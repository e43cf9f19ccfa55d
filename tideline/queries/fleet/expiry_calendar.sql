SELECT lower(db_name) AS db_name, boundary::DATE + days_to_keep_data + 1 AS expiry_date,
    count(*) AS partition_count, coalesce(sum(row_count), 0)::BIGINT AS row_count,
    coalesce(sum(row_count) FILTER (is_archive), 0)::BIGINT AS rows_to_archive,
    (coalesce(sum(pages), 0) // 128)::BIGINT AS size_mb
FROM runnable JOIN slots USING (function_id) LEFT JOIN slot_sizes USING (function_id, partition_number)
WHERE expiry_date BETWEEN '2024-07-11' AND '2025-07-10' GROUP BY ALL
