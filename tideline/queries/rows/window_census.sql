WITH zoned AS (
    SELECT partition_number, hi,
        CASE WHEN hi < '2024-01-12' THEN 'tail' WHEN hi <= '2024-07-10' THEN 'middle' ELSE 'head' END AS zone
    FROM play_ranges
)
SELECT zone_name, (SELECT count(hi) FROM zoned WHERE zone = zone_name) AS boundary_count,
    expected::BIGINT AS expected_count,
    (SELECT count(hi) FROM zoned WHERE zone = zone_name) = expected AS is_match,
    (SELECT count(*) FROM placed_wagers JOIN zoned USING (partition_number) WHERE zone = zone_name) AS wager_rows,
    (SELECT count(*) FROM placed_sessions JOIN zoned USING (partition_number) WHERE zone = zone_name) AS session_rows
FROM (VALUES ('tail', 180), ('middle', NULL), ('head', 30)) AS zones(zone_name, expected)
