WITH pairs AS (
    SELECT t.table_id, s.table_id AS staging_id
    FROM catalog_tables t JOIN catalog_tables s
        ON lower(s.db_name) = lower(t.db_name) AND lower(s.schema_name) = lower(t.schema_name)
        AND lower(s.table_name) = lower(t.table_name || '_Empty')
), places AS (
    SELECT pairs.*, column_no FROM pairs JOIN catalog_columns USING (table_id)
    UNION SELECT pairs.*, column_no FROM pairs JOIN catalog_columns c ON c.table_id = staging_id
)
SELECT p.*, CASE
    WHEN s.table_id IS NULL THEN 'missing'
    WHEN t.table_id IS NULL THEN 'extra'
    WHEN lower(t.column_name) <> lower(s.column_name) THEN 'name'
    WHEN lower(t.data_type) <> lower(s.data_type) OR t.max_length IS DISTINCT FROM s.max_length
        OR t.num_precision IS DISTINCT FROM s.num_precision OR t.num_scale IS DISTINCT FROM s.num_scale THEN 'type'
    WHEN t.is_nullable <> s.is_nullable THEN 'nullability'
    WHEN t.computed_text IS DISTINCT FROM s.computed_text THEN 'computed'
    WHEN t.key_ordinal IS DISTINCT FROM s.key_ordinal OR t.is_descending IS DISTINCT FROM s.is_descending THEN 'key'
    END AS problem
FROM places p
LEFT JOIN catalog_columns t ON t.table_id = p.table_id AND t.column_no = p.column_no
LEFT JOIN catalog_columns s ON s.table_id = p.staging_id AND s.column_no = p.column_no
WHERE problem IS NOT NULL
