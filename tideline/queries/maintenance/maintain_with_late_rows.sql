-- The earlier run merges everything before merged_end into one partition, which the late rows land in.
WITH earlier AS (
    SELECT merged_end, EXISTS (FROM placed_wagers WHERE hi = merged_end AND loaded_at < '2024-07-01') AS is_taken
    FROM (SELECT max(b) AS merged_end FROM play_bounds WHERE b < '2024-01-03')
)
SELECT CASE
    WHEN NOT is_expired THEN 'live'
    WHEN hi <= merged_end AND loaded_at >= '2024-07-01'
        THEN strftime(merged_end, 'wagers_%Y%m%d_%H%M%S%g') || if(is_taken, '_late1', '')
    ELSE strftime(hi, 'wagers_%Y%m%d_%H%M%S%g') END AS place,
    count(*) AS row_count, sum(stake)::DECIMAL(29, 4) AS stake_sum
FROM placed_wagers, earlier GROUP BY ALL
