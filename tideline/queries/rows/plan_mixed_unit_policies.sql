-- The boundaries that each policy expires and adds are worked out by hand.
WITH plans (source, unit_name, cutoff, expired_count, tail_end, split_count, first_new, last_new) AS (
    VALUES ('orders', 'YEAR', '1996-12-19', 2, '1996-01-01', 1, '2003-01-01', '2003-01-01'),
        ('orders', 'QUARTER', '1996-12-19', 8, '1996-10-01', 2, '2002-01-01', '2002-04-01'),
        ('events', 'WEEK', '2024-01-16', 3, '2024-01-14', 2, '2024-02-11', '2024-02-18'),
        ('events', 'DAY', '2024-01-16', 15, '2024-01-15', 3, '2024-02-02', '2024-02-04'),
        ('events', 'HOUR', '2024-01-29', 24, '2024-01-28 23:00:00', 4, '2024-01-30 15:00:00', '2024-01-30 18:00:00')
)
SELECT unit_name, cutoff::TIMESTAMP AS cutoff, expired_count::BIGINT AS expired_count,
    count(keys.source) FILTER (k IS NULL OR k < tail_end::TIMESTAMP) AS rows_to_purge,
    split_count::BIGINT AS split_count, first_new::TIMESTAMP AS first_new, last_new::TIMESTAMP AS last_new,
    count(*) FILTER (k >= first_new::TIMESTAMP) AS rows_to_move
FROM plans LEFT JOIN (
    SELECT 'orders' AS source, o_orderdate AS k FROM orders UNION ALL SELECT 'events', ts FROM events
) keys USING (source)
GROUP BY ALL
