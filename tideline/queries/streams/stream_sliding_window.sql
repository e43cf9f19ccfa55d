WITH clock AS (
    SELECT least(max(placed_at), max(loaded_at), TIMESTAMP '2024-07-10 12:30:00')::DATE AS today
    FROM wagers HAVING count(placed_at) > 0
), ends AS (
    SELECT today, (SELECT max(b) FROM play_bounds WHERE b < today - 180) AS tail_end,
        coalesce((SELECT max(b) FROM play_real_bounds WHERE b > today), today + INTERVAL 1 DAY) AS anchor
    FROM (SELECT max(today) AS today FROM clock)
), slid AS (
    SELECT (row_number() OVER w)::INT AS partition_number, lag(b) OVER w AS lo, b AS hi
    FROM (
        SELECT b FROM play_bounds, ends WHERE tail_end IS NULL OR b >= tail_end
        UNION SELECT anchor + to_days(i::INT) FROM ends, range(1, 100) AS steps(i)
            WHERE anchor + to_days(i::INT - 1) < today + 30
        UNION SELECT NULL
    )
    WINDOW w AS (ORDER BY b NULLS LAST)
)
SELECT slid.*, count(wager_id) AS row_count, sum(stake)::DECIMAL(29, 4) AS stake_sum
FROM slid LEFT JOIN (FROM wagers, ends WHERE tail_end IS NULL OR placed_at >= tail_end)
    ON coalesce(placed_at, '-infinity') >= coalesce(lo, '-infinity')
    AND coalesce(placed_at, '-infinity') < coalesce(hi, 'infinity')
GROUP BY ALL
