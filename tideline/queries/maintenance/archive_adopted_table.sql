WITH tail AS (
    SELECT max(placed_at::DATE) FILTER (placed_at < '2024-01-12') AS tail_end FROM wagers
)
SELECT placed_at::DATE AS part_date,
    count(*) FILTER (tail_end IS NULL OR placed_at >= tail_end) AS rows_kept,
    count(*) - rows_kept AS rows_archived,
    count(*) AS rows_restored,
    sum(stake)::DECIMAL(29, 4) AS stake_restored
FROM wagers, tail
GROUP BY part_date
