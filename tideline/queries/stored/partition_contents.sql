SELECT partition_number, lo, hi, count(*) AS row_count, count(*) - count(placed_at) AS null_keys,
    min(placed_at) AS min_key, max(placed_at) AS max_key, sum(stake)::DECIMAL(29, 4) AS stake_sum,
    coalesce(sum(length(remark)), 0)::BIGINT AS remark_chars
FROM placed_wagers GROUP BY ALL
