WITH purges AS (
    SELECT table_name, partition_number, p.hi AS boundary, count(player_id) AS row_count
    FROM (FROM play_tables, play_stages) p LEFT JOIN play_rows USING (stage, table_name, partition_number)
    WHERE stage = 'given' AND p.hi < '2024-01-12' GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY phase, boundary, table_name, step_name))::INT AS step_no,
    step_name, table_name, partition_number, boundary, row_count
FROM (
    SELECT 1 AS phase, 'Start' AS step_name
    UNION ALL BY NAME SELECT 2 AS phase, if(row_count > 0, 'ARCHIVE', 'ARCHIVE EMPTY') AS step_name, * FROM purges
    UNION ALL BY NAME SELECT 2 AS phase, 'TRUNCATE PARTITION' AS step_name, * FROM purges
    UNION ALL BY NAME SELECT 3 AS phase, 'MERGE' AS step_name, b AS boundary FROM play_merges
    UNION ALL BY NAME SELECT DISTINCT 4 AS phase, 'RECLAIM' AS step_name FROM play_merges
    UNION ALL BY NAME SELECT 5 AS phase, 'SPLIT' AS step_name, b AS boundary FROM play_due
    UNION ALL BY NAME SELECT 6 AS phase, 'End' AS step_name
)
