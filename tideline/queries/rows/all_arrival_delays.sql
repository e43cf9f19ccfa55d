SELECT placed_at::DATE - dayofweek(placed_at)::INT AS week_start,
    count(*) FILTER (loaded_at::DATE > placed_at::DATE) AS next_day_rows,
    list_sort(list((epoch_us(loaded_at) - epoch_us(placed_at)) // 1000000)) AS delays
FROM wagers WHERE placed_at <= loaded_at GROUP BY ALL
