SELECT function_id, count(table_id) AS member_count,
    string_agg(schema_name || '.' || table_name, ', ' ORDER BY table_id) AS member_names,
    CASE WHEN lower(key_type) IN ('datetime', 'datetime2', 'smalldatetime', 'date') THEN 0
         WHEN lower(key_type) = 'int' THEN 1 WHEN lower(key_type) = 'bigint' THEN 2 END AS key_class,
    (SELECT length(min(boundary_int)::VARCHAR)::INT FROM slots s WHERE s.function_id = f.function_id) AS key_width,
    coalesce((SELECT sum(row_count) FROM slot_sizes s WHERE s.function_id = f.function_id), 0)::BIGINT AS row_count
FROM partition_functions f LEFT JOIN members USING (function_id) GROUP BY f.function_id, key_type
