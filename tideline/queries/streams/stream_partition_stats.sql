SELECT partition_number, count(*) AS row_count, count(*) - count(placed_at) AS null_keys, min(placed_at) AS min_key,
    max(placed_at) AS max_key, max(loaded_at) AS last_loaded, sum(stake)::DECIMAL(29, 4) AS stake_sum
FROM placed_wagers GROUP BY ALL
