SELECT policy_id, insert_time, db_name, function_name, days_to_keep_data, num_future_partitions,
    boundary_unit, is_active, is_archive
FROM retention_policies
UNION ALL
SELECT (SELECT coalesce(max(policy_id), 0) FROM retention_policies) + row_number() OVER (ORDER BY function_id),
    TIMESTAMP '2024-07-10 12:30:00', db_name, function_name, 180, 30, 'Day', true, false
FROM partition_functions SEMI JOIN members USING (function_id) ANTI JOIN matched_policies USING (function_id)
