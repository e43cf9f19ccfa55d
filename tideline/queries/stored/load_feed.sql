SELECT partition_number, hi, count(*) FILTER (is_new) AS rows_added, count(*) AS row_count,
    sum(stake)::DECIMAL(29, 4) AS stake_sum, sum(payout)::DECIMAL(29, 4) AS payout_sum
FROM (
    SELECT partition_number, hi, stake, payout, false AS is_new FROM placed_wagers
    UNION ALL SELECT partition_number, hi, stake, payout, true FROM sound_feed
) GROUP BY ALL
