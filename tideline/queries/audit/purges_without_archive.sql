SELECT log_id, policy_id, l.insert_time, table_name, boundary_time, row_total
FROM log_rows l JOIN retention_policies p ON db = lower(p.db_name) AND fn = lower(p.function_name)
WHERE is_archive AND is_plain AND step_name IN ('TRUNCATE PARTITION', 'TRUNCATE') AND coalesce(row_total, 1) > 0
    AND NOT EXISTS (
        FROM log_rows e
        WHERE e.is_plain AND e.step_name = 'BCP' AND e.db = l.db AND e.fn = l.fn
            AND lower(e.schema_name) = lower(l.schema_name) AND lower(e.table_name) = lower(l.table_name)
            AND e.boundary_time = l.boundary_time AND (e.insert_time, e.log_id) < (l.insert_time, l.log_id)
    )
