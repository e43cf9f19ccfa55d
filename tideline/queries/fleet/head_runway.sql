SELECT policy_id, head_count, head_count = num_future_partitions AS is_match, last_boundary,
    target AS target_boundary,
    CASE WHEN last_boundary >= target THEN 0
         WHEN unit = 'YEAR' THEN year(target) - year(last_boundary)
         WHEN unit = 'QUARTER' THEN date_diff('month', date_trunc('quarter', last_boundary), target) // 3
         WHEN unit = 'MONTH' THEN date_diff('month', last_boundary, target)
         WHEN unit = 'WEEK' THEN (target::DATE - last_boundary::DATE + dayofweek(last_boundary)) // 7
         WHEN unit = 'DAY' THEN target::DATE - last_boundary::DATE
         ELSE date_diff('hour', last_boundary, target) END AS units_short,
    (last_boundary::DATE - DATE '2024-07-10')::INT AS days_left
FROM (
    SELECT policy_id, unit, target, num_future_partitions, count(*) FILTER (boundary > '2024-07-10') AS head_count,
        max(boundary) FILTER (NOT is_placeholder) AS last_boundary
    FROM runnable LEFT JOIN bounds USING (function_id) GROUP BY ALL
)
