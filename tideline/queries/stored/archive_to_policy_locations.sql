SELECT archive_path, archive_name, table_name, count(*) AS row_count, count(DISTINCT player_id) AS player_count
FROM (
    SELECT 'cold_play' AS archive_path, table_name || strftime(hi, '_%Y%m%d_%H%M%S%g') AS archive_name, table_name, player_id
    FROM play_rows WHERE stage = 'given' AND NOT is_kept
    UNION ALL SELECT 'cold_ads', 'ad_impressions_' || hi, 'ad_impressions', player_id FROM placed_ads WHERE is_expired
) GROUP BY ALL
