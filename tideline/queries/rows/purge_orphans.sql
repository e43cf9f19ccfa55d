SELECT session_id, s.player_id, started_at, count(*) AS wager_count,
    sum(stake)::DECIMAL(29, 4) AS stake_sum, max(placed_at) AS last_placed
FROM placed_sessions s JOIN placed_wagers w USING (session_id)
WHERE s.is_expired AND NOT w.is_expired GROUP BY ALL
