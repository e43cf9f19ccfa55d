-- The held-out attempts with a baseline risk: the earlier failure rate of their step and hour.
WITH attempts AS (
    SELECT log_id, step_name, hour(insert_time) AS hour, insert_time < '2024-07-06' AS is_known,
        coalesce(next_step = step_name AND NOT next_is_plain, false) AS has_failed
    FROM log_rows WHERE is_plain AND step_name IN ('MERGE', 'SPLIT')
)
SELECT log_id, step_name, has_failed, coalesce(
    avg(has_failed::INT) FILTER (is_known) OVER (PARTITION BY step_name, hour),
    avg(has_failed::INT) FILTER (is_known) OVER (), 0) AS baseline
FROM attempts QUALIFY NOT is_known
