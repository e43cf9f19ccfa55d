-- Terms that the SQL definitions share. They are stated for clarity, not for speed.
WITH
-- Integer keys that name a time, with the start of their period.
key_times AS (
    SELECT k, t FROM (
        SELECT k, try_strptime(
            CASE length(k::VARCHAR)
                WHEN 6 THEN k || '010000' WHEN 8 THEN k || '0000'
                WHEN 10 THEN k || '00' WHEN 12 THEN k::VARCHAR
            END, '%Y%m%d%H%M') AS t
        FROM (SELECT time_key AS k FROM ad_impressions UNION SELECT boundary_int FROM partition_slots)
    )
    WHERE year(t) >= 1753 AND starts_with(strftime(t, '%Y%m%d%H%M'), k::VARCHAR)
),
slots AS (
    SELECT s.*, coalesce(boundary_time, t) AS boundary
    FROM partition_slots s LEFT JOIN key_times ON k = boundary_int
),
arcade_slots AS (
    SELECT lower(function_name) AS name, slots.*
    FROM slots JOIN partition_functions USING (function_id)
    WHERE lower(db_name) = 'arcade'
),

-- The play family on 2024-07-10: its boundaries as given, merged, split, and after both.
play_bounds AS (SELECT DISTINCT boundary AS b FROM arcade_slots WHERE name = 'pf_play' AND b IS NOT NULL),
play_real_bounds AS (
    SELECT b FROM play_bounds
    WHERE b < (SELECT max(b) FROM play_bounds) OR b <= TIMESTAMP '2024-07-10 12:30:00' + INTERVAL 1000 DAY
),
play_tail_end AS (SELECT max(b) AS tail_end FROM play_bounds WHERE b < '2024-01-12'),
play_merges AS (SELECT b FROM play_bounds, play_tail_end WHERE b < tail_end),
play_due AS (
    SELECT anchor + to_days(i::INT) AS b
    FROM (
        SELECT coalesce(max(b), TIMESTAMP '2024-07-11') AS anchor FROM play_real_bounds WHERE b > '2024-07-10'
    ), range(1, 100) AS steps(i)
    WHERE anchor + to_days(i::INT - 1) < '2024-08-09'
),
play_stages AS (
    SELECT stage, (row_number() OVER w)::INT AS partition_number, lag(b) OVER w AS lo, b AS hi
    FROM (
        SELECT 'given' AS stage, b FROM play_bounds
        UNION SELECT 'merged', b FROM play_bounds ANTI JOIN play_merges USING (b)
        UNION SELECT 'split', b FROM (FROM play_bounds UNION FROM play_due)
        UNION SELECT 'slid', b FROM (FROM play_bounds UNION FROM play_due) ANTI JOIN play_merges USING (b)
        UNION SELECT unnest(['given', 'merged', 'split', 'slid']), NULL
    )
    WINDOW w AS (PARTITION BY stage ORDER BY b NULLS LAST)
),
play_ranges AS (SELECT * EXCLUDE (stage) FROM play_stages WHERE stage = 'given'),
play_tables AS (SELECT unnest(['play_sessions', 'wagers']) AS table_name),
play_keys AS (
    SELECT 'wagers' AS table_name, placed_at AS k, player_id, stake FROM wagers
    UNION ALL SELECT 'play_sessions', started_at, player_id, NULL FROM play_sessions
),
-- Every row of the family at every stage; is_kept unless its given partition has expired.
play_rows AS (
    SELECT play_keys.*, play_stages.*, tail_end IS NULL OR coalesce(k >= tail_end, false) AS is_kept
    FROM play_keys JOIN play_stages
        ON coalesce(k, '-infinity') >= coalesce(lo, '-infinity') AND coalesce(k, '-infinity') < coalesce(hi, 'infinity'),
    play_tail_end
),
placed_wagers AS (
    SELECT *, coalesce(hi < '2024-01-12', false) AS is_expired
    FROM wagers JOIN play_ranges
        ON coalesce(placed_at, '-infinity') >= coalesce(lo, '-infinity')
        AND coalesce(placed_at, '-infinity') < coalesce(hi, 'infinity')
),
placed_sessions AS (
    SELECT *, coalesce(hi < '2024-01-12', false) AS is_expired
    FROM play_sessions JOIN play_ranges
        ON started_at >= coalesce(lo, '-infinity') AND started_at < coalesce(hi, 'infinity')
),

-- The ad views under their integer boundaries.
ads_bounds AS (
    SELECT DISTINCT boundary_int AS b, t
    FROM arcade_slots LEFT JOIN key_times ON k = boundary_int
    WHERE name = 'pf_ads' AND boundary_int IS NOT NULL
),
ads_ranges AS (
    SELECT (row_number() OVER w)::INT AS partition_number, lag(b) OVER w AS lo, b AS hi,
        coalesce(t < '2024-07-06', false) AS is_expired
    FROM (FROM ads_bounds UNION ALL SELECT NULL, NULL)
    WINDOW w AS (ORDER BY b NULLS LAST)
),
placed_ads AS (
    FROM (SELECT *, 1 + (SELECT count(*) FROM ads_bounds WHERE b <= time_key) AS n FROM ad_impressions)
    JOIN ads_ranges ON partition_number = n
),

-- The feed, with each text's value where it spells one, and its sound rows as placed wagers.
typed_feed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            trim(placed_text, ' '), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(trim(placed_text, ' ') AS TIMESTAMP) END AS placed_at,
        CASE WHEN regexp_full_match(trim(stake_text, ' '), '-?\d{1,15}(\.\d{1,4})?')
            THEN try_cast(trim(stake_text, ' ') AS DECIMAL(19, 4)) END AS stake,
        CASE WHEN regexp_full_match(trim(payout_text, ' '), '-?\d{1,15}(\.\d{1,4})?')
            THEN try_cast(trim(payout_text, ' ') AS DECIMAL(19, 4)) END AS payout
    FROM wager_feed
),
sound_feed AS (
    FROM typed_feed JOIN play_ranges
        ON placed_at >= coalesce(lo, '-infinity') AND placed_at < coalesce(hi, 'infinity')
    WHERE wager_id IS NOT NULL AND player_id IS NOT NULL AND stake IS NOT NULL
        AND coalesce(length(game_code), 0) <= 24
        AND (payout IS NOT NULL OR coalesce(trim(payout_text, ' '), '') = '')
),

-- Policies and the catalog at 2024-07-10 12:30.
units (unit, step, this_start) AS (
    VALUES ('YEAR', INTERVAL 1 YEAR, TIMESTAMP '2024-01-01'),
        ('QUARTER', INTERVAL 3 MONTH, TIMESTAMP '2024-07-01'),
        ('MONTH', INTERVAL 1 MONTH, TIMESTAMP '2024-07-01'),
        ('WEEK', INTERVAL 7 DAY, TIMESTAMP '2024-07-07'),
        ('DAY', INTERVAL 1 DAY, TIMESTAMP '2024-07-10'),
        ('HOUR', INTERVAL 1 HOUR, TIMESTAMP '2024-07-10 12:00:00')
),
members AS (
    FROM catalog_tables
    WHERE function_id IS NOT NULL AND NOT is_system AND NOT ends_with(lower(table_name), '_empty')
),
base_sizes AS (FROM partition_sizes WHERE index_no IN (0, 1)),
slot_sizes AS (
    SELECT function_id, partition_number,
        sum(row_total)::BIGINT AS row_count, sum(in_row_pages + lob_pages)::BIGINT AS pages
    FROM base_sizes JOIN members USING (table_id) GROUP BY ALL
),
matched_policies AS (
    SELECT p.*, function_id, key_type
    FROM retention_policies p LEFT JOIN partition_functions f
        ON lower(p.db_name) = lower(f.db_name) AND lower(p.function_name) = lower(f.function_name)
),
runnable AS (
    SELECT *, TIMESTAMP '2024-07-10' - to_days(days_to_keep_data) AS cutoff,
        this_start + step * num_future_partitions AS target
    FROM matched_policies JOIN units ON unit = upper(boundary_unit)
    WHERE is_active AND function_id IN (SELECT function_id FROM members)
        AND lower(key_type) IN ('datetime', 'datetime2', 'smalldatetime', 'date', 'int', 'bigint')
),
bounds AS (
    SELECT function_id, boundary,
        boundary = max(boundary) OVER (PARTITION BY function_id)
            AND boundary > TIMESTAMP '2024-07-10 12:30:00' + INTERVAL 1000 DAY AS is_placeholder
    FROM (SELECT DISTINCT function_id, boundary FROM slots WHERE boundary IS NOT NULL)
),
due AS (
    FROM (
        SELECT policy_id, function_id, anchor + step * i AS boundary
        FROM (
            SELECT *, unnest(range(1, num_future_partitions + 26)) AS i, coalesce((
                SELECT max(boundary) FROM bounds b
                WHERE b.function_id = r.function_id AND boundary > '2024-07-10' AND NOT is_placeholder
            ), this_start + step) AS anchor
            FROM runnable r WHERE is_split
        )
        WHERE anchor + step * (i - 1) < target
    ) ANTI JOIN bounds USING (function_id, boundary)
),
last_sizes AS (
    SELECT t.table_id, active_partition, min(s.partition_number) AS partition_number,
        coalesce(sum(row_total), 0)::BIGINT AS row_count,
        (coalesce(sum(in_row_pages), 0) // 128 + 64)::BIGINT AS size_mb
    FROM (
        SELECT table_id, max(partition_number) FILTER (row_total > 0) AS active_partition
        FROM catalog_tables LEFT JOIN base_sizes USING (table_id) GROUP BY ALL
    ) t LEFT JOIN base_sizes s ON s.table_id = t.table_id AND s.partition_number = active_partition - 1
    GROUP BY ALL
),

-- The log with lower-case names, each row's run, and what follows it.
log_rows AS (
    SELECT *, lower(db_name) AS db, lower(function_name) AS fn, error_xml IS NULL AS is_plain,
        count(*) FILTER (step_name = 'Start' AND error_xml IS NULL) OVER w AS run_no,
        lead(insert_time) OVER w AS next_time, lead(step_name) OVER w AS next_step,
        lead(error_xml IS NULL) OVER w AS next_is_plain
    FROM maintenance_log
    WINDOW w AS (PARTITION BY lower(db_name), lower(function_name) ORDER BY insert_time, log_id)
)
