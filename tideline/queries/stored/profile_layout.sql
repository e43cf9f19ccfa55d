WITH files AS (
    SELECT partition_number, month, min(placed_at) AS first_key, max(placed_at) AS last_key,
        coalesce(bool_and(k >= previous), true) AS is_sorted
    FROM (
        SELECT *, lag(k) OVER (PARTITION BY partition_number, month ORDER BY loaded_at, k) AS previous
        FROM (SELECT *, date_trunc('month', loaded_at) AS month, coalesce(placed_at, '-infinity') AS k FROM placed_wagers)
    ) GROUP BY ALL
)
SELECT partition_number, file_count, row_count, is_unique, is_sorted, overlapping_files
FROM (
    SELECT f.partition_number, count(DISTINCT f.month) AS file_count, bool_and(f.is_sorted) AS is_sorted,
        count(DISTINCT f.month) FILTER (other.month IS NOT NULL) AS overlapping_files
    FROM files f LEFT JOIN files other ON other.partition_number = f.partition_number AND other.month <> f.month
        AND other.first_key <= f.last_key AND f.first_key <= other.last_key
    GROUP BY ALL
) JOIN (
    SELECT partition_number, count(*) AS row_count, count(*) = count(DISTINCT (wager_id, placed_at)) AS is_unique
    FROM placed_wagers GROUP BY ALL
) USING (partition_number)
