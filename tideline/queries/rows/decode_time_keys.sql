SELECT impression_id, time_key, t AS key_ts,
    CASE WHEN t IS NOT NULL THEN 'ok'
         WHEN time_key IS NULL OR length(time_key::VARCHAR) IN (1, 2, 3, 4, 5, 7) THEN 'empty'
         ELSE 'invalid' END AS status
FROM ad_impressions LEFT JOIN key_times ON k = time_key
