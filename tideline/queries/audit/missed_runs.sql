WITH owed AS (
    SELECT policy_id, lower(db_name) AS db, lower(function_name) AS fn, day::DATE AS day
    FROM retention_policies, range(DATE '2024-06-26', DATE '2024-07-10', INTERVAL 1 DAY) AS days(day)
    WHERE is_active AND day >= insert_time::DATE
), missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY policy_id ORDER BY day))::INT AS stretch
    FROM owed ANTI JOIN (
        SELECT db, fn, insert_time::DATE AS day FROM log_rows WHERE is_plain AND step_name = 'End'
    ) USING (db, fn, day)
)
SELECT policy_id, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS day_count,
    max(day) = '2024-07-09' AS is_ongoing
FROM missed GROUP BY policy_id, stretch
