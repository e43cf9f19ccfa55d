SELECT file_group_id, min(lower(db_name)) AS db_name, min(file_group) AS file_group, count(*) AS file_count,
    sum(size_pages // 128)::BIGINT AS size_mb, coalesce(sum(used_pages // 128), 0)::BIGINT AS used_mb
FROM data_files ANTI JOIN partition_slots USING (file_group_id) GROUP BY file_group_id
