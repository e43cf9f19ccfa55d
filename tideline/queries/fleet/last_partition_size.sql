SELECT table_id, active_partition, partition_number, row_count, size_mb FROM last_sizes
