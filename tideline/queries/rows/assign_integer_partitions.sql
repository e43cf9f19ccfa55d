SELECT impression_id, time_key, partition_number, time_partition,
    coalesce(time_partition <> partition_number, false) AS is_misrouted,
    is_misrouted AND is_expired AND coalesce(time_end >= '2024-07-06', true) AS is_purged_early
FROM placed_ads LEFT JOIN (
    SELECT k, (1 + count(DISTINCT a.t) FILTER (a.t <= d.t))::INT AS time_partition,
        min(a.t) FILTER (a.t > d.t) AS time_end
    FROM key_times d LEFT JOIN ads_bounds a ON true GROUP BY k
) ON k = time_key
