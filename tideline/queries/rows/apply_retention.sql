SELECT wager_id, placed_at, stake,
    CASE WHEN is_expired THEN 'expired' WHEN placed_at < '2024-01-12' THEN 'overdue' ELSE 'kept' END AS verdict
FROM placed_wagers
