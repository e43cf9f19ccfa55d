WITH offers AS (
    SELECT if(count(*) OVER (PARTITION BY wager_id, placed_at) = 1, 1, 2) AS load_no, wager_id, placed_at, loaded_at, stake
    FROM wagers
    UNION ALL SELECT 3, wager_id, placed_at, received_at, stake FROM sound_feed
), loads AS (
    -- The second load is all repeats, so a table that refuses them holds only the first when the third comes.
    SELECT on_duplicate, load_no, on_duplicate = 'refuse' AND CASE load_no
        WHEN 1 THEN false
        WHEN 2 THEN EXISTS (FROM offers o WHERE o.load_no = 2)
        ELSE EXISTS (SELECT 1 FROM offers o WHERE o.load_no <> 2 GROUP BY wager_id, placed_at HAVING count(*) > 1)
    END AS is_refused
    FROM (VALUES ('ignore'), ('refuse')) AS rules(on_duplicate), (VALUES (1), (2), (3)) AS numbers(load_no)
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY wager_id, placed_at ORDER BY load_no, loaded_at, stake) = 1 AS is_first
    FROM offers
), outcomes AS (
    SELECT on_duplicate, load_no, if(is_refused, 'refused', 'loaded') AS status, count(wager_id) AS rows_offered,
        count(wager_id) FILTER (is_taken) AS rows_added, sum(stake) FILTER (is_taken) AS stake_added
    FROM (
        SELECT *, if(on_duplicate = 'ignore', is_first, NOT is_refused) AS is_taken
        FROM loads LEFT JOIN judged USING (load_no)
    ) GROUP BY ALL
)
SELECT * EXCLUDE (stake_added), (sum(rows_added) OVER so_far)::BIGINT AS row_count,
    (sum(stake_added) OVER so_far)::DECIMAL(29, 4) AS stake_sum
FROM outcomes
WINDOW so_far AS (PARTITION BY on_duplicate ORDER BY load_no)
