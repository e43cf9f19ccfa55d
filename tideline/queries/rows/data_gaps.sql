SELECT placement_id, hour_start,
    lead(hour_start) OVER (PARTITION BY placement_id ORDER BY hour_start) AS next_hour,
    date_diff('hour', hour_start, next_hour) AS units_apart
FROM (
    SELECT DISTINCT placement_id, date_trunc('hour', t) AS hour_start
    FROM ad_impressions JOIN key_times ON k = time_key WHERE length(k::VARCHAR) IN (10, 12)
)
QUALIFY units_apart <> 1
