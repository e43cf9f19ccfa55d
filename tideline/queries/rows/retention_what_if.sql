SELECT table_name, days_kept, cutoff, (SELECT count(*) FROM play_bounds WHERE b < cutoff) AS expired_count,
    count(*) FILTER (hi < cutoff) AS rows_expired,
    count(player_id) FILTER (hi IS NULL OR hi >= cutoff) AS rows_kept,
    count(*) FILTER ((hi IS NULL OR hi >= cutoff) AND k < cutoff) AS rows_overdue,
    min(k) FILTER (hi IS NULL OR hi >= cutoff) AS oldest_kept
FROM play_tables LEFT JOIN (FROM play_rows WHERE stage = 'given') USING (table_name), (
    SELECT days_kept, TIMESTAMP '2024-07-10' - to_days(days_kept) AS cutoff
    FROM (SELECT unnest([7, 30, 90, 180, 1700]) AS days_kept)
)
GROUP BY table_name, days_kept, cutoff
