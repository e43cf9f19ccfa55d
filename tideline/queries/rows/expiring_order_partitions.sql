SELECT n::INT AS partition_number,
    CASE WHEN n > 1 THEN TIMESTAMP '1995-01-01' + to_months(n::INT - 2) END AS lo,
    CASE WHEN n < 82 THEN TIMESTAMP '1995-01-01' + to_months(n::INT - 1) END AS hi,
    count(o_orderkey) AS row_count, coalesce(hi < '1996-12-19', false) AS is_expired
FROM range(1, 83) AS partitions(n)
LEFT JOIN orders ON n = least(greatest(date_diff('month', TIMESTAMP '1995-01-01', o_orderdate) + 2, 1), 82)
GROUP BY n
