WITH days AS (
    SELECT DISTINCT placed_at::DATE AS b FROM wagers WHERE placed_at IS NOT NULL
), ends AS (
    SELECT max(b) FILTER (b < '2024-01-12') AS tail_end,
        coalesce(max(b) FILTER (b > '2024-07-10' AND NOT is_placeholder), DATE '2024-07-11') AS anchor
    FROM (SELECT b, b = max(b) OVER () AND b > DATE '2024-07-10' + 1000 AS is_placeholder FROM days)
), slid AS (
    SELECT (row_number() OVER w)::INT AS partition_number, lag(b) OVER w AS lo, b AS hi
    FROM (
        SELECT b FROM days, ends WHERE tail_end IS NULL OR b >= tail_end
        UNION SELECT anchor + i::INT FROM ends, range(1, 31) AS steps(i) WHERE anchor + i::INT <= '2024-08-09'
        UNION SELECT NULL
    )
    WINDOW w AS (ORDER BY b NULLS LAST)
)
SELECT slid.*, count(wager_id) AS row_count, sum(stake)::DECIMAL(29, 4) AS stake_sum
FROM slid LEFT JOIN (FROM wagers, ends WHERE tail_end IS NULL OR placed_at >= tail_end)
    ON placed_at::DATE IS NOT DISTINCT FROM lo
GROUP BY ALL
