SELECT *, count(*) OVER (PARTITION BY wager_id, placed_at) - 1 AS ignored_rows
FROM wagers
QUALIFY row_number() OVER (
    PARTITION BY wager_id, placed_at
    ORDER BY loaded_at, player_id, session_id NULLS FIRST, game_code NULLS FIRST, stake,
        payout NULLS FIRST, channel, remark NULLS FIRST
) = 1
