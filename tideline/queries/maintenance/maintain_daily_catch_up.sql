-- Added boundaries lie far from the tail, so each run's tail follows from the given boundaries.
WITH runs AS (
    SELECT run_time,
        (SELECT max(b) FROM play_bounds WHERE b < run_time::DATE - 180) AS tail_end,
        (SELECT greatest(count(*) - 1, 0) FROM play_bounds WHERE b < run_time::DATE - 180) AS merged,
        (SELECT count(*) FROM range(100) AS steps(i) WHERE anchor + to_days(i::INT) < run_time::DATE + 30) AS added
    FROM generate_series(
        TIMESTAMP '2024-07-04 12:30:00', TIMESTAMP '2024-07-10 12:30:00', INTERVAL 1 DAY) AS days(run_time),
    (SELECT coalesce(max(b), TIMESTAMP '2024-07-05') AS anchor FROM play_real_bounds WHERE b > '2024-07-04')
), states AS (
    SELECT run_time, merged, added, count(wager_id) AS loaded,
        count(wager_id) FILTER (tail_end IS NULL OR placed_at >= tail_end) AS live,
        sum(stake) FILTER (tail_end IS NULL OR placed_at >= tail_end) AS stakes
    FROM runs LEFT JOIN wagers ON loaded_at <= run_time GROUP BY ALL
)
SELECT run_time, loaded - lag(loaded, 1, 0) OVER w AS rows_loaded,
    loaded - live - lag(loaded - live, 1, 0) OVER w AS rows_purged,
    merged - lag(merged, 1, 0) OVER w AS merge_count, added - lag(added, 1, 0) OVER w AS split_count,
    live AS rows_live, stakes::DECIMAL(29, 4) AS stake_live
FROM states WINDOW w AS (ORDER BY run_time)
