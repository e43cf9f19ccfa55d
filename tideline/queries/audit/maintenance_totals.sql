SELECT CASE grouping(db, week_start) WHEN 0 THEN 'week' WHEN 1 THEN 'database' ELSE 'all' END AS level_name,
    db AS db_name, week_start, count(*) FILTER (step = 'Start') AS run_count,
    count(*) FILTER (step IN ('TRUNCATE PARTITION', 'TRUNCATE')) AS purge_count,
    count(*) FILTER (step = 'MERGE') AS merge_count, count(*) FILTER (step = 'SPLIT') AS split_count,
    count(error_xml) AS error_count,
    coalesce(sum(row_total) FILTER (step IN ('TRUNCATE PARTITION', 'TRUNCATE')), 0)::BIGINT AS rows_purged,
    coalesce(sum(size_mb) FILTER (step IN ('REMOVE FILE', 'RECLAIM')), 0)::BIGINT AS freed_mb
FROM (
    SELECT *, if(is_plain, step_name, NULL) AS step, insert_time::DATE - dayofweek(insert_time)::INT AS week_start
    FROM log_rows
) GROUP BY ROLLUP (db, week_start)
