SELECT any_value(log_id) FILTER (is_plain AND step_name = 'Start') AS start_log_id,
    db AS db_name, fn AS function_name,
    any_value(insert_time) FILTER (is_plain AND step_name = 'Start') AS started_at,
    min(insert_time) FILTER (is_plain AND step_name = 'End') AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS duration_ms,
    count(*) FILTER (is_plain) AS step_count, count(error_xml) AS error_count,
    CASE WHEN ended_at IS NOT NULL THEN if(error_count = 0, 'clean', 'with_errors')
         ELSE if(error_count = 0, 'cut_off', 'failed') END AS outcome
FROM log_rows WHERE run_no > 0 GROUP BY db, fn, run_no
