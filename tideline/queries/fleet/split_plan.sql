WITH widths AS (
    SELECT function_id, length(min(k)::VARCHAR) AS width FROM slots JOIN key_times ON k = boundary_int GROUP BY ALL
)
SELECT policy_id, boundary, left(strftime(boundary, '%Y%m%d%H%M'), width)::BIGINT AS boundary_int,
    partition_number AS cut_partition, coalesce(row_count, 0) AS rows_at_risk
FROM (
    SELECT *, (1 + (
        SELECT count(*) FROM bounds b WHERE b.function_id = due.function_id AND b.boundary < due.boundary
    ))::INT AS partition_number FROM due
) LEFT JOIN widths USING (function_id) LEFT JOIN slot_sizes USING (function_id, partition_number)
