SELECT partition_number, count(*) AS row_count,
    count(DISTINCT player_id) AS players, count(DISTINCT wager_id) AS wagers
FROM placed_wagers GROUP BY ALL
UNION ALL
SELECT 0, count(*), count(DISTINCT player_id), count(DISTINCT wager_id) FROM placed_wagers WHERE NOT is_expired
