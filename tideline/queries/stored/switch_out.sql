SELECT partition_number, wager_id, placed_at, loaded_at, player_id, stake, payout, remark
FROM placed_wagers WHERE is_expired
