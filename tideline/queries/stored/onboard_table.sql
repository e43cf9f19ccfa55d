WITH weeks AS (SELECT *, (ts::DATE - dayofweek(ts)::INT)::TIMESTAMP AS week FROM events),
ranges AS (
    SELECT (row_number() OVER w)::INT AS partition_number, lag(b) OVER w AS lo, b AS hi
    FROM (
        SELECT unnest(generate_series(min(week), max(week) + INTERVAL 21 DAY, INTERVAL 7 DAY)) AS b FROM weeks
        UNION ALL SELECT NULL
    )
    WINDOW w AS (ORDER BY b NULLS LAST)
)
SELECT partition_number, lo, hi, count(event_id) AS row_count, count(DISTINCT user_id) AS user_count,
    min(ts) AS min_key, max(ts) AS max_key
FROM ranges LEFT JOIN weeks ON week IS NOT DISTINCT FROM lo GROUP BY ALL
