SELECT *, count(*) OVER (PARTITION BY lower(target)) - 1 AS clash_count
FROM (
    SELECT policy_id, table_id, partition_number,
        path || if(ends_with(path, '\'), '', '\') || table_name || '_'
            || coalesce(strftime(boundary_time, '%Y%m%d_%H%M%S%g'), boundary_int::VARCHAR) AS target,
        sum(row_total)::BIGINT AS row_count
    FROM (SELECT policy_id, function_id, cutoff, coalesce(archive_path, 'NONE') AS path FROM runnable WHERE is_archive)
    JOIN slots USING (function_id) JOIN members USING (function_id) JOIN base_sizes USING (table_id, partition_number)
    WHERE boundary < cutoff
    GROUP BY ALL HAVING sum(row_total) > 0
)
