SELECT wager_id, placed_at, count(*) AS copies, count(DISTINCT wagers) AS variants,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM wagers GROUP BY wager_id, placed_at HAVING copies > 1
