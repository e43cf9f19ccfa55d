SELECT feed_id, wager_id, placed_at, stake, partition_number, hi, (received_at::DATE - 180)::TIMESTAMP AS cutoff,
    (received_at::DATE - placed_at::DATE)::INT AS age_days
FROM sound_feed WHERE hi < cutoff
