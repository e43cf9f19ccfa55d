SELECT date_trunc('month', placed_at)::DATE AS month_start, game_code,
    count(*) FILTER (NOT is_expired) AS rows_live, count(*) FILTER (is_expired) AS rows_archived,
    count(DISTINCT player_id) AS player_count,
    sum(stake)::DECIMAL(29, 4) AS stake_sum, sum(payout)::DECIMAL(29, 4) AS payout_sum
FROM placed_wagers GROUP BY ALL
