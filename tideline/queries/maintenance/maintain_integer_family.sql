WITH head AS (
    SELECT coalesce(max(t), TIMESTAMP '2024-07-10 13:00:00') AS anchor FROM ads_bounds
    WHERE t > '2024-07-10'
        AND (t < (SELECT max(t) FROM ads_bounds) OR t <= TIMESTAMP '2024-07-10 12:30:00' + INTERVAL 1000 DAY)
), slid AS (
    SELECT (row_number() OVER w)::INT AS partition_number, lag(b) OVER w AS lo, b AS hi
    FROM (
        SELECT b FROM ads_bounds WHERE (t < (SELECT max(t) FROM ads_bounds WHERE t < '2024-07-06')) IS NOT TRUE
        UNION SELECT strftime(anchor + to_hours(i), '%Y%m%d%H')::BIGINT
            FROM head, range(1, 30) AS steps(i) WHERE anchor + to_hours(i - 1) < '2024-07-11'
        UNION SELECT NULL
    )
    WINDOW w AS (ORDER BY b NULLS LAST)
)
SELECT 'live' AS place, slid.*, count(impression_id) AS row_count, sum(charge)::DECIMAL(29, 4) AS charge_sum
FROM slid LEFT JOIN (FROM placed_ads WHERE NOT is_expired) a
    ON (slid.lo IS NULL OR time_key >= slid.lo) AND (slid.hi IS NULL OR time_key < slid.hi OR time_key IS NULL)
GROUP BY ALL
UNION ALL
SELECT 'ad_impressions_' || hi, partition_number, lo, hi, count(*), sum(charge)::DECIMAL(29, 4)
FROM placed_ads WHERE is_expired GROUP BY ALL
