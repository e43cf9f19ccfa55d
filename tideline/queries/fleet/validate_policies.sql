SELECT policy_id, function_id, 'unknown_function' AS finding FROM matched_policies WHERE function_id IS NULL
UNION ALL SELECT policy_id, function_id, 'no_tables'
    FROM matched_policies ANTI JOIN members USING (function_id) WHERE function_id IS NOT NULL
UNION ALL SELECT policy_id, function_id, 'bad_key_type' FROM matched_policies
    WHERE lower(key_type) NOT IN ('datetime', 'datetime2', 'smalldatetime', 'date', 'int', 'bigint')
UNION ALL SELECT policy_id, function_id, 'bad_unit'
    FROM matched_policies ANTI JOIN units ON unit = upper(boundary_unit)
UNION ALL SELECT policy_id, function_id, 'no_archive_path'
    FROM matched_policies WHERE is_archive AND (archive_path IS NULL OR archive_path = '')
UNION ALL SELECT NULL, function_id, 'no_policy'
    FROM partition_functions SEMI JOIN members USING (function_id) ANTI JOIN matched_policies USING (function_id)
