WITH placed AS (
    SELECT f.function_id,
        (SELECT count(*) + 1 FROM bounds b WHERE b.function_id = f.function_id AND boundary <= insert_time) AS n,
        (SELECT min(boundary) FROM bounds b WHERE b.function_id = f.function_id AND boundary > insert_time) AS hi
    FROM maintenance_log l LEFT JOIN partition_functions f
        ON lower(l.db_name) = lower(f.db_name) AND lower(l.function_name) = lower(f.function_name)
)
SELECT function_id, if(function_id IS NULL, NULL, n)::INT AS partition_number, hi, count(*) AS rows_before,
    count(*) FILTER ((hi < cutoff) IS NOT TRUE) AS rows_live, count(*) FILTER (hi < cutoff AND is_archive) AS rows_archived
FROM placed LEFT JOIN runnable USING (function_id)
GROUP BY ALL
