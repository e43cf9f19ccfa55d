WITH stored AS (
    SELECT function_id, k, int_key
    FROM (
        SELECT table_name, k, NULL::BIGINT AS int_key FROM play_keys
        UNION ALL SELECT 'maintenance_log', insert_time, NULL FROM maintenance_log
        UNION ALL SELECT 'ad_impressions', NULL, time_key FROM ad_impressions
    ) r JOIN members m ON lower(m.table_name) = r.table_name AND lower(db_name) = 'arcade'
), tails AS (
    SELECT policy_id, function_id, is_archive,
        max(boundary) FILTER (boundary < cutoff) AS tail_end, max(boundary_int) FILTER (boundary < cutoff) AS int_end,
        count(DISTINCT boundary) + (SELECT count(*) FROM due d WHERE d.policy_id = r.policy_id)
            - greatest(count(DISTINCT boundary) FILTER (boundary < cutoff AND is_merge) - 1, 0) AS boundary_count
    FROM runnable r LEFT JOIN slots USING (function_id) GROUP BY policy_id, function_id, is_archive
), done AS (
    SELECT policy_id,
        count(s.function_id) FILTER (tail_end IS NOT NULL AND coalesce(k < tail_end, int_key < int_end, true))
            AS rows_purged,
        if(is_archive, rows_purged, 0) AS rows_archived, count(s.function_id) - rows_purged AS rows_live,
        boundary_count
    FROM tails LEFT JOIN stored s USING (function_id) GROUP BY policy_id, is_archive, boundary_count
)
SELECT policy_id, function_name,
    CASE WHEN NOT is_active THEN 'skipped' WHEN rows_live IS NULL THEN 'failed' ELSE 'done' END AS status,
    done.* EXCLUDE (policy_id)
FROM retention_policies LEFT JOIN done USING (policy_id) WHERE lower(db_name) = 'arcade'
