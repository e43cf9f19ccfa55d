SELECT policy_id, zone_name, boundary, next_boundary,
    CASE unit
        WHEN 'YEAR' THEN year(next_boundary) - year(boundary)
        WHEN 'QUARTER' THEN date_diff('month', date_trunc('quarter', boundary), date_trunc('quarter', next_boundary)) // 3
        WHEN 'MONTH' THEN date_diff('month', boundary, next_boundary)
        WHEN 'WEEK' THEN (next_boundary::DATE - boundary::DATE + dayofweek(boundary)) // 7
        WHEN 'DAY' THEN next_boundary::DATE - boundary::DATE
        ELSE date_diff('hour', boundary, next_boundary) END AS units_apart
FROM (
    SELECT *, lead(boundary) OVER (PARTITION BY policy_id, zone_name ORDER BY boundary) AS next_boundary
    FROM runnable JOIN bounds USING (function_id), (VALUES ('tail'), ('head')) AS zones(zone_name)
    WHERE if(zone_name = 'tail', boundary < cutoff, boundary > '2024-07-10')
) WHERE units_apart <> 1
