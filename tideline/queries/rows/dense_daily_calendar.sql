WITH daily AS (
    SELECT player_id, placed_at::DATE AS on_date, count(*) AS n, sum(stake) AS stakes
    FROM wagers WHERE placed_at >= '2024-01-12' AND placed_at < '2024-07-11' GROUP BY ALL
), calendar AS (
    SELECT player_id, unnest(generate_series(min(on_date), max(on_date), INTERVAL 1 DAY))::DATE AS on_date
    FROM daily GROUP BY player_id
)
SELECT player_id, on_date, coalesce(n, 0) AS row_count, coalesce(stakes, 0)::DECIMAL(29, 4) AS stake_sum,
    (on_date - max(on_date) FILTER (n > 0) OVER (PARTITION BY player_id ORDER BY on_date))::INT AS idle_days
FROM calendar LEFT JOIN daily USING (player_id, on_date)
