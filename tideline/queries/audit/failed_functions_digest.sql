SELECT db AS db_name, run_date, count(*) AS failure_count, count(DISTINCT fn) AS function_count,
    string_agg(fn, ', ' ORDER BY insert_time, log_id) FILTER (nth = 1) AS failed_functions,
    min(insert_time) AS first_failure
FROM (
    SELECT *, insert_time::DATE AS run_date,
        row_number() OVER (PARTITION BY db, fn, insert_time::DATE ORDER BY insert_time, log_id) AS nth
    FROM log_rows
    WHERE NOT is_plain AND db IS NOT NULL AND fn IS NOT NULL AND coalesce(step_name, '') NOT IN ('MERGE', 'SPLIT')
) GROUP BY db, run_date
