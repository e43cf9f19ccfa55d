SELECT partition_number,
    row_number() OVER (PARTITION BY partition_number ORDER BY placed_at NULLS FIRST, wager_id DESC) AS row_pos,
    placed_at, wager_id
FROM placed_wagers WHERE hi <= '2024-07-10'
