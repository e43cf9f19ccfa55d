SELECT attempts.* FROM (
    SELECT function_id, boundary_time AS boundary, step_name, log_id, insert_time AS last_tried,
        count(*) OVER (PARTITION BY function_id, boundary_time, step_name) AS attempt_count
    FROM log_rows JOIN partition_functions f ON db = lower(f.db_name) AND fn = lower(f.function_name)
    WHERE is_plain AND step_name IN ('MERGE', 'SPLIT') AND boundary_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY function_id, boundary_time ORDER BY insert_time DESC, log_id DESC) = 1
) attempts LEFT JOIN bounds USING (function_id, boundary)
WHERE (step_name = 'MERGE') = (is_placeholder IS NOT NULL)
