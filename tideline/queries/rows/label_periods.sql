SELECT unit_name, label, 'FG_wagers_' || label AS group_name, 'wagers_' || label AS file_stem,
    count(*) AS row_count, sum(stake)::DECIMAL(29, 4) AS stake_sum
FROM (
    SELECT stake, unit AS unit_name, strftime(placed_at, '%Y') || CASE unit
        WHEN 'YEAR' THEN ''
        WHEN 'QUARTER' THEN '_Q' || quarter(placed_at)
        WHEN 'MONTH' THEN strftime(placed_at, '_%m')
        WHEN 'WEEK' THEN printf(
            '_W%02d', strftime(placed_at, '%U')::INT + (dayofweek(date_trunc('year', placed_at)) > 0)::INT)
        WHEN 'DAY' THEN strftime(placed_at, '_%m_%d')
        ELSE strftime(placed_at, '_%m_%d_%H') END AS label
    FROM wagers, units WHERE placed_at IS NOT NULL
) GROUP BY ALL
