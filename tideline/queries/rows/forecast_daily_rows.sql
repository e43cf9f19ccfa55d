WITH days AS (
    SELECT t.table_name, x, count(k) AS y
    FROM play_tables t CROSS JOIN range(180) AS days(x)
    LEFT JOIN play_keys p ON p.table_name = t.table_name AND k::DATE - DATE '2024-01-12' = x
    GROUP BY ALL
), weekdays AS (
    SELECT table_name, x % 7 AS weekday, avg(x) AS mean_x, avg(y) AS mean_y FROM days GROUP BY ALL
), trends AS (
    SELECT table_name, regr_slope(y - mean_y, x - mean_x) AS slope, sum(y)::BIGINT AS training_rows
    FROM days JOIN weekdays USING (table_name) WHERE weekday = x % 7 GROUP BY ALL
)
SELECT table_name, DATE '2024-01-12' + x::INT AS on_date,
    greatest(mean_y + slope * (x - mean_x), 0) AS forecast_rows, training_rows
FROM trends JOIN weekdays USING (table_name) JOIN range(180, 210) AS ahead(x) ON weekday = x % 7
