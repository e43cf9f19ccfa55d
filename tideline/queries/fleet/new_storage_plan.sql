SELECT policy_id, boundary, 'FG_' || stem AS group_name, stem AS file_stem, size_mb
FROM (
    SELECT *, replace(table_name, ' ', '') || strftime(boundary, '_%Y') || CASE unit
        WHEN 'YEAR' THEN ''
        WHEN 'QUARTER' THEN '_Q' || quarter(boundary)
        WHEN 'MONTH' THEN strftime(boundary, '_%m')
        WHEN 'WEEK' THEN printf(
            '_W%02d', strftime(boundary, '%U')::INT + (dayofweek(date_trunc('year', boundary)) > 0)::INT)
        WHEN 'DAY' THEN strftime(boundary, '_%m_%d')
        ELSE strftime(boundary, '_%m_%d_%H') END AS stem
    FROM due JOIN runnable USING (policy_id, function_id)
    JOIN (FROM members QUALIFY table_id = min(table_id) OVER (PARTITION BY function_id)) USING (function_id)
    JOIN last_sizes USING (table_id)
    WHERE create_file_group
)
