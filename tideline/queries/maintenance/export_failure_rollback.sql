SELECT partition_number, hi, if(has_failed, 'rolled_back', 'archived') AS outcome,
    if(has_failed, n, 0) AS rows_live, 0::BIGINT AS rows_staged, if(has_failed, 0, n) AS rows_archived, stake_sum
FROM (
    SELECT partition_number, hi, count(*) AS n, sum(stake)::DECIMAL(29, 4) AS stake_sum,
        partition_number = max(partition_number) OVER () AS has_failed
    FROM placed_wagers WHERE is_expired GROUP BY partition_number, hi
)
