SELECT table_name, 0 AS width, 0 AS key_class, count(*) AS row_count, count(*) - count(k) AS null_rows,
    0::BIGINT AS invalid_rows, min(k) AS min_ts, max(k) AS max_ts
FROM play_keys GROUP BY table_name
UNION ALL
SELECT 'ad_impressions', coalesce(length(time_key::VARCHAR), 0)::INT AS width, 2, count(*),
    count(*) - count(time_key), count(time_key) - count(t), min(t), max(t)
FROM ad_impressions LEFT JOIN key_times ON k = time_key GROUP BY width
