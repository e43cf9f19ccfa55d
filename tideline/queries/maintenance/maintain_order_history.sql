-- Afterwards the boundaries are the 60 month starts from 1996-12-01 through 2001-11-01.
WITH kept AS (
    SELECT *, least(date_diff('month', TIMESTAMP '1996-12-01', k) + 2, 61) AS n
    FROM (
        SELECT 'orders' AS table_name, o_orderkey AS order_key, o_orderdate AS k FROM orders
        UNION ALL SELECT 'lineitem', l_orderkey, l_shipdate FROM lineitem
    ) WHERE k >= '1996-12-01'
)
SELECT table_name, n::INT AS partition_number,
    CASE WHEN n > 1 THEN TIMESTAMP '1996-12-01' + to_months(n::INT - 2) END AS lo,
    CASE WHEN n < 61 THEN TIMESTAMP '1996-12-01' + to_months(n::INT - 1) END AS hi,
    count(k) AS row_count, count(DISTINCT order_key) AS order_count, min(k) AS min_key, max(k) AS max_key
FROM (FROM (VALUES ('orders'), ('lineitem')) AS family(table_name), range(1, 62) AS partitions(n))
LEFT JOIN kept USING (table_name, n)
GROUP BY table_name, n
