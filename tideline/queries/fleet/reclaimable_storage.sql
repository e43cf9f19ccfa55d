WITH managed AS (
    SELECT *, max(partition_number) FILTER (boundary < cutoff) OVER (PARTITION BY policy_id) AS tail_end
    FROM runnable JOIN slots USING (function_id) WHERE is_merge
), candidates AS (
    SELECT policy_id, function_id, file_group_id FROM managed WHERE boundary < cutoff
    EXCEPT SELECT policy_id, function_id, file_group_id FROM managed WHERE partition_number > tail_end
), sized AS (
    SELECT policy_id, c.file_group_id,
        c.file_group_id = max(c.file_group_id) OVER (PARTITION BY policy_id) AS is_held_back,
        EXISTS (FROM slots s WHERE s.file_group_id = c.file_group_id AND s.function_id <> c.function_id) AS is_shared,
        count(file_id) AS file_count, coalesce(sum(size_pages // 128), 0)::BIGINT AS size_mb,
        coalesce(sum(used_pages // 128), 0)::BIGINT AS used_mb
    FROM candidates c LEFT JOIN data_files USING (file_group_id) GROUP BY policy_id, c.function_id, c.file_group_id
)
SELECT *, (sum(if(is_held_back, 0, size_mb)) OVER (PARTITION BY policy_id))::BIGINT AS policy_total_mb FROM sized
