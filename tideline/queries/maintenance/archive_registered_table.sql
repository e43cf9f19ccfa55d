WITH tail AS (
    SELECT max(placed_at::DATE) AS tail_end FROM wagers WHERE placed_at < '2024-01-12'
), judged AS (
    SELECT *, tail_end IS NOT NULL AND (placed_at IS NULL OR placed_at < tail_end) AS is_expired FROM wagers, tail
)
SELECT placed_at::DATE AS part_date, payout IS NOT NULL AS is_settled,
    count(*) FILTER (NOT is_expired) AS rows_kept, count(*) FILTER (is_expired) AS rows_archived,
    count(*) AS rows_restored, sum(stake)::DECIMAL(29, 4) AS stake_restored
FROM judged
GROUP BY ALL
