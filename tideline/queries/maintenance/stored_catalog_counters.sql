WITH log_bounds AS (SELECT DISTINCT boundary AS b FROM arcade_slots WHERE name = 'pf_log')
SELECT table_name, partition_number, boundary, count(*) AS row_count
FROM (
    SELECT table_name, partition_number, hi AS boundary FROM play_rows WHERE stage = 'given'
    UNION ALL
    SELECT 'ad_impressions', partition_number, t FROM placed_ads LEFT JOIN ads_bounds ON b = hi
    UNION ALL
    SELECT 'maintenance_log', (1 + count(*) FILTER (b <= insert_time))::INT, min(b) FILTER (b > insert_time)
    FROM maintenance_log, log_bounds GROUP BY log_id
)
WHERE table_name IN (SELECT lower(table_name) FROM members WHERE lower(db_name) = 'arcade')
GROUP BY ALL
