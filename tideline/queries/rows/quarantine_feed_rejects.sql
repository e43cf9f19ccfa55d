SELECT feed_id, column_name,
    CASE WHEN column_name = 'game_code' THEN 'too_long'
         WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'missing' ELSE 'bad_value' END AS reason,
    raw_value
FROM (
    SELECT feed_id, 'game_code' AS column_name, game_code AS raw_value FROM typed_feed WHERE length(game_code) > 24
    UNION ALL SELECT feed_id, 'wager_id', NULL FROM typed_feed WHERE wager_id IS NULL
    UNION ALL SELECT feed_id, 'player_id', NULL FROM typed_feed WHERE player_id IS NULL
    UNION ALL SELECT feed_id, 'placed_text', placed_text FROM typed_feed WHERE placed_at IS NULL
    UNION ALL SELECT feed_id, 'stake_text', stake_text FROM typed_feed WHERE stake IS NULL
    UNION ALL SELECT feed_id, 'payout_text', payout_text FROM typed_feed
        WHERE payout IS NULL AND trim(payout_text, ' ') <> ''
)
