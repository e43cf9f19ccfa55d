WITH corrections AS (
    SELECT wager_id, placed_at, hi FROM sound_feed WHERE received_at >= '2024-07-04'
    QUALIFY row_number() OVER (PARTITION BY wager_id ORDER BY received_at DESC, feed_id DESC) = 1
), loaded AS (
    SELECT wager_id, placed_at, hi FROM placed_wagers
    UNION ALL SELECT wager_id, placed_at, hi FROM sound_feed WHERE received_at < '2024-07-04'
), kept AS (
    SELECT wager_id, placed_at FROM (FROM loaded ANTI JOIN corrections USING (wager_id) UNION ALL FROM corrections)
    WHERE (hi < '2024-01-12') IS NOT TRUE
)
SELECT partition_number,
    row_number() OVER (PARTITION BY partition_number ORDER BY placed_at NULLS FIRST, wager_id DESC) AS row_pos,
    placed_at, wager_id, 'zstd' AS codec
FROM kept JOIN play_stages ON stage = 'slid'
    AND coalesce(placed_at, '-infinity') >= coalesce(lo, '-infinity')
    AND coalesce(placed_at, '-infinity') < coalesce(hi, 'infinity')
