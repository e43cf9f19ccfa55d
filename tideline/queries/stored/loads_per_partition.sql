SELECT partition_number, count(DISTINCT date_trunc('month', loaded_at)) AS load_count,
    load_count > 1 AS was_compacted, count(*) AS row_count, sum(stake)::DECIMAL(29, 4) AS stake_sum
FROM placed_wagers GROUP BY partition_number
