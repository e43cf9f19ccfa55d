SELECT partition_number, wager_id, placed_at, player_id, game_code, stake, payout, remark
FROM placed_wagers WHERE placed_at >= '2024-02-28 06:00:00' AND placed_at < '2024-03-31 02:30:00'
