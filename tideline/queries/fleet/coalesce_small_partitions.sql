WITH RECURSIVE closed AS MATERIALIZED (
    SELECT function_id, partition_number, coalesce(pages, 0) AS pages,
        row_number() OVER (PARTITION BY function_id ORDER BY partition_number) AS place
    FROM slots LEFT JOIN slot_sizes USING (function_id, partition_number) WHERE boundary <= '2024-07-10'
), packed AS (
    SELECT *, partition_number AS opened, pages AS filled FROM closed WHERE place = 1
    UNION ALL
    SELECT c.*, if(filled + c.pages <= 16384, opened, c.partition_number),
        if(filled + c.pages <= 16384, filled + c.pages, c.pages)
    FROM packed p JOIN closed c ON c.function_id = p.function_id AND c.place = p.place + 1
)
SELECT function_id, opened AS first_partition, max(partition_number) AS last_partition,
    count(*) AS partition_count, sum(pages)::BIGINT AS page_count
FROM packed GROUP BY ALL
