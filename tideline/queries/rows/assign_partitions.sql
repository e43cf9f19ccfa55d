SELECT wager_id, placed_at, partition_number, lo, hi FROM placed_wagers
