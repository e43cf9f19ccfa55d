WITH offered AS (
    SELECT table_name, k, false AS is_new FROM play_keys UNION ALL SELECT 'wagers', placed_at, true FROM sound_feed
)
SELECT t.table_name, partition_number, hi, count(*) FILTER (NOT is_new) AS rows_given,
    count(*) FILTER (is_new) AS rows_appended, count(is_new) FILTER (hi < '2024-01-12') AS rows_purged,
    count(is_new) - rows_purged AS rows_live
FROM (FROM play_tables, play_stages WHERE stage = 'slid') t LEFT JOIN offered o ON o.table_name = t.table_name
    AND coalesce(k, '-infinity') >= coalesce(lo, '-infinity') AND coalesce(k, '-infinity') < coalesce(hi, 'infinity')
GROUP BY t.table_name, partition_number, hi
