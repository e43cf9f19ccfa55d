WITH added AS (
    SELECT anchor + to_days(i::INT) AS b
    FROM (
        SELECT coalesce(max(b), TIMESTAMP '2024-07-15') AS anchor FROM play_real_bounds WHERE b > '2024-07-14'
    ), range(1, 100) AS steps(i)
    WHERE anchor + to_days(i::INT - 1) < '2024-08-13'
), edges AS (
    SELECT count(*) AS given, count(*) FILTER (b < '2024-01-12') AS first_tail,
        count(*) FILTER (b < '2024-01-16') AS second_tail, greatest(second_tail - 1, 0) AS merges,
        (SELECT count(*) FROM added) AS splits
    FROM play_bounds
), counts AS (
    SELECT count(*) AS stored, count(*) FILTER (hi < '2024-01-12') AS first_purge,
        count(*) FILTER (hi < '2024-01-16') AS both_purges,
        count(*) FILTER (EXISTS (FROM added WHERE b <= k AND b > coalesce(lo, '-infinity'))) AS moved
    FROM play_rows WHERE stage = 'given'
)
SELECT 1 AS run_no, first_tail AS expired_count, 0::BIGINT AS merge_count, 0::BIGINT AS split_count,
    given AS boundary_count, first_purge AS rows_purged, 0::BIGINT AS rows_moved, stored - first_purge AS rows_live
FROM edges, counts
UNION ALL
SELECT 2, second_tail, merges, splits, given - merges + splits, both_purges - first_purge, moved, stored - both_purges
FROM edges, counts
