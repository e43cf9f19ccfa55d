SELECT wager_id, placed_at,
    strftime(placed_at, '%Y%m')::BIGINT AS key_6,
    strftime(placed_at, '%Y%m%d')::BIGINT AS key_8,
    strftime(placed_at, '%Y%m%d%H')::BIGINT AS key_10,
    strftime(placed_at, '%Y%m%d%H%M')::BIGINT AS key_12
FROM wagers
