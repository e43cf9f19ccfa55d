SELECT partition_number, count(*) AS row_count FROM placed_wagers WHERE hi <= '2024-07-10' GROUP BY ALL
