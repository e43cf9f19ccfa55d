WITH latest AS (
    FROM sound_feed QUALIFY row_number() OVER (PARTITION BY wager_id ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT partition_number, count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added, count(*) FILTER (fate <> 'removed') AS row_count,
    (sum(stake) FILTER (fate <> 'removed'))::DECIMAL(29, 4) AS stake_sum,
    (sum(payout) FILTER (fate <> 'removed'))::DECIMAL(29, 4) AS payout_sum
FROM (
    SELECT partition_number, stake, payout,
        if(wager_id IN (SELECT wager_id FROM latest), 'removed', 'stays') AS fate FROM placed_wagers
    UNION ALL SELECT partition_number, stake, payout, 'added' FROM latest
) GROUP BY ALL
