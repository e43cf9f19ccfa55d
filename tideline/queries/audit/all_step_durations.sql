SELECT step_name, list_sort(list((epoch_us(next_time) - epoch_us(insert_time)) // 1000)) AS durations
FROM log_rows
WHERE run_no > 0 AND is_plain AND step_name <> 'End' AND next_time IS NOT NULL
    AND (next_is_plain AND next_step = 'Start') IS NOT TRUE
GROUP BY ALL
