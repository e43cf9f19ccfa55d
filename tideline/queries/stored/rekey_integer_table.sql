SELECT strftime(t, '%Y%m%d')::INT AS day_key, count(*) AS row_count,
    count(*) FILTER (length(k::VARCHAR) <> 10) AS off_width_rows,
    count(DISTINCT placement_id) AS placement_count, sum(charge)::DECIMAL(29, 4) AS charge_sum
FROM ad_impressions JOIN key_times ON k = time_key GROUP BY ALL
