SELECT table_id, count(*) AS point_count, active + 1 AS next_partition,
    greatest(regr_intercept(mb, n) + regr_slope(mb, n) * (active + 1), 0) + 64 AS forecast_mb,
    arg_max(mb, n) + 64 AS last_mb
FROM (
    SELECT table_id, partition_number AS n, sum(in_row_pages) / 128 AS mb,
        max(partition_number) OVER (PARTITION BY table_id) AS active
    FROM base_sizes JOIN members USING (table_id) WHERE row_total > 0 GROUP BY table_id, partition_number
) WHERE n < active GROUP BY table_id, active HAVING point_count >= 3
