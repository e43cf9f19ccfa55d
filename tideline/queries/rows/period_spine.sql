SELECT session_id, unit AS unit_name, n::INT AS period_no, started_at + step * n AS period_start,
    (CASE unit
        WHEN 'DAY' THEN period_start::DATE + 1
        WHEN 'WEEK' THEN period_start::DATE + (7 - dayofweek(period_start))::INT
        ELSE last_day(period_start) + 1 END)::TIMESTAMP AS period_end
FROM (
    SELECT *, unnest(range(least(greatest(date_diff('day', started_at, ended_at), 0), 2001) + 1)) AS n
    FROM play_sessions, units WHERE unit IN ('DAY', 'WEEK', 'MONTH')
)
WHERE n = 0 OR started_at + step * n < ended_at
QUALIFY max(n) OVER (PARTITION BY session_id, unit) <= 2000
