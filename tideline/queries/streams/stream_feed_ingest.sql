SELECT wager_id, placed_at, partition_number, feed_id, stake, payout
FROM sound_feed QUALIFY row_number() OVER (PARTITION BY wager_id, placed_at ORDER BY received_at, feed_id) = 1
