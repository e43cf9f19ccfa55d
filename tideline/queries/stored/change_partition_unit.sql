WITH weeks AS (
    SELECT (row_number() OVER w)::INT AS partition_number, lag(b) OVER w AS lo, b AS hi
    FROM (
        SELECT unnest(generate_series(TIMESTAMP '2023-12-17', TIMESTAMP '2024-08-11', INTERVAL 7 DAY)) AS b
        UNION ALL SELECT NULL
    )
    WINDOW w AS (ORDER BY b NULLS LAST)
)
SELECT weeks.*, count(DISTINCT old.partition_number) AS source_count, count(wager_id) AS row_count,
    sum(stake)::DECIMAL(29, 4) AS stake_sum
FROM weeks LEFT JOIN placed_wagers old
    ON coalesce(placed_at, '-infinity') >= coalesce(weeks.lo, '-infinity')
    AND coalesce(placed_at, '-infinity') < coalesce(weeks.hi, 'infinity')
GROUP BY ALL
