SELECT policy_id, partition_number, boundary, file_group_id, coalesce(row_count, 0) AS row_count,
    coalesce(pages, 0) // 128 AS size_mb,
    is_merge AND boundary < max(boundary) OVER (PARTITION BY policy_id) AS will_merge
FROM runnable JOIN slots USING (function_id) LEFT JOIN slot_sizes USING (function_id, partition_number)
WHERE boundary < cutoff
