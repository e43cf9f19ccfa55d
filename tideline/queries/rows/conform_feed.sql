SELECT row_number() OVER (ORDER BY received_at, feed_id) AS row_no, feed_id, wager_id, placed_at, player_id,
    game_code, stake, payout, 'online' AS channel, remark, (stake - payout)::DECIMAL(20, 4) AS net_amount
FROM sound_feed
