WITH expired AS (
    SELECT policy_id, partition_number, boundary, coalesce(row_count, 0) AS row_count, is_archive,
        is_merge AND boundary < max(boundary) OVER (PARTITION BY policy_id) AS will_merge
    FROM runnable JOIN slots USING (function_id) LEFT JOIN slot_sizes USING (function_id, partition_number)
    WHERE boundary < cutoff
)
SELECT policy_id,
    row_number() OVER (PARTITION BY policy_id ORDER BY phase, boundary, partition_number, step_name) AS step_no,
    step_name, partition_number, boundary, row_count
FROM (
    SELECT policy_id, unnest([1, 6]) AS phase, unnest(['Start', 'End']) AS step_name FROM runnable
    UNION ALL BY NAME SELECT *, 2 AS phase, 'ARCHIVE' AS step_name FROM expired WHERE is_archive AND row_count > 0
    UNION ALL BY NAME SELECT *, 2 AS phase, 'TRUNCATE PARTITION' AS step_name FROM expired
    UNION ALL BY NAME SELECT DISTINCT policy_id, boundary, 3 AS phase, 'MERGE' AS step_name FROM expired WHERE will_merge
    UNION ALL BY NAME SELECT DISTINCT policy_id, 4 AS phase, 'RECLAIM' AS step_name FROM expired WHERE will_merge
    UNION ALL BY NAME SELECT policy_id, boundary, 5 AS phase, 'SPLIT' AS step_name FROM due
)
