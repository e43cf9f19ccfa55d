SELECT *, median(row_count) OVER w AS median_rows, row_count / median_rows AS times_median,
    row_count / sum(row_count) OVER w AS table_share
FROM (
    SELECT table_id, partition_number, sum(row_total)::BIGINT AS row_count
    FROM base_sizes JOIN members USING (table_id) GROUP BY ALL HAVING row_count > 0
)
WINDOW w AS (PARTITION BY table_id) QUALIFY row_count > 4 * median_rows
