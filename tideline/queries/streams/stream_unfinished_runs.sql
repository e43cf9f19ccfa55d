SELECT s.log_id, s.db AS db_name, s.fn AS function_name, s.insert_time AS started_at,
    count(r.error_xml) AS error_count, max(r.insert_time) AS last_seen
FROM log_rows s JOIN log_rows r ON r.db IS NOT DISTINCT FROM s.db AND r.fn IS NOT DISTINCT FROM s.fn
    AND r.insert_time BETWEEN s.insert_time AND s.insert_time + INTERVAL 1 HOUR
WHERE s.is_plain AND s.step_name = 'Start'
GROUP BY ALL HAVING count(*) FILTER (r.is_plain AND r.step_name = 'End') = 0
