SELECT policy_id, partition_number, open_since, row_count, pages // 128 AS size_mb, is_split
FROM runnable JOIN (
    SELECT function_id, partition_number, max(boundary) OVER (PARTITION BY function_id) AS open_since
    FROM slots QUALIFY partition_number = max(partition_number) OVER (PARTITION BY function_id)
) USING (function_id) JOIN slot_sizes USING (function_id, partition_number)
WHERE row_count > 0
