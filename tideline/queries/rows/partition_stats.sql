SELECT partition_number, r.lo, r.hi, count(impression_id) AS row_count,
    count(impression_id) - count(time_key) AS null_keys, min(time_key) AS min_key, max(time_key) AS max_key
FROM ads_ranges r LEFT JOIN placed_ads USING (partition_number) GROUP BY ALL
