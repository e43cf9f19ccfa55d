WITH expired AS (FROM runnable JOIN slots USING (function_id) WHERE boundary < cutoff),
held AS (
    SELECT policy_id, table_id, partition_number, sum(row_total) AS n
    FROM expired JOIN members USING (function_id) JOIN base_sizes USING (table_id, partition_number) GROUP BY ALL
), planned AS (
    SELECT policy_id, cutoff,
        (SELECT count(*) FROM expired e WHERE e.policy_id = r.policy_id) AS expired_count,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM held h WHERE h.policy_id = r.policy_id) AS rows_to_purge,
        (SELECT count(*) FROM held h WHERE h.policy_id = r.policy_id AND n > 0 AND r.is_archive) AS archive_count,
        greatest((SELECT count(DISTINCT boundary) FROM expired e
            WHERE e.policy_id = r.policy_id AND is_merge) - 1, 0) AS merge_count,
        (SELECT count(*) FROM due d WHERE d.policy_id = r.policy_id) AS split_count
    FROM runnable r
)
SELECT policy_id,
    CASE WHEN NOT is_active THEN 'skipped' WHEN cutoff IS NULL THEN 'failed' ELSE 'planned' END AS status,
    planned.* EXCLUDE (policy_id)
FROM retention_policies LEFT JOIN planned USING (policy_id)
