SELECT partition_number, if(stored = 0, 'switched', 'refused') AS status,
    if(stored = 0, staged, stored) AS rows_table, if(stored = 0, 0, staged) AS rows_staging,
    coalesce(stored_stake, all_stake)::DECIMAL(29, 4) AS stake_table
FROM (
    SELECT partition_number, count(*) FILTER (loaded_at < '2024-07-08') AS stored,
        count(*) FILTER (loaded_at >= '2024-07-08') AS staged,
        sum(stake) FILTER (loaded_at < '2024-07-08') AS stored_stake, sum(stake) AS all_stake
    FROM placed_wagers GROUP BY ALL
) WHERE staged > 0
