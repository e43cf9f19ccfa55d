WITH fields AS (
    SELECT *, '`' || replace(column_name, '`', '``') || '`' AS name, CASE
        WHEN kind IN ('int', 'bigint', 'smallint', 'date') THEN upper(kind)
        WHEN kind IN ('decimal', 'numeric')
            THEN printf('DECIMAL(%d,%d)', coalesce(num_precision, 18), coalesce(num_scale, 0))
        WHEN kind IN ('datetime', 'datetime2', 'smalldatetime') THEN 'TIMESTAMP_NTZ'
        WHEN regexp_full_match(kind, 'n?(var)?char|n?text|xml|sysname|uniqueidentifier') THEN 'STRING'
        WHEN regexp_full_match(kind, '(var)?binary|image|geography|geometry|hierarchyid') THEN 'BINARY'
        ELSE MAP {'bit': 'BOOLEAN', 'tinyint': 'SMALLINT', 'real': 'FLOAT', 'float': 'DOUBLE',
            'smallmoney': 'DECIMAL(10,4)', 'money': 'DECIMAL(19,4)', 'sql_variant': 'VARIANT'}[kind]
        END AS spark_type
    FROM (SELECT *, lower(data_type) AS kind FROM catalog_columns)
)
SELECT table_id, table_name || '_Empty' AS staging_name, column_no,
    name || ' ' || spark_type || if(is_nullable, '', ' NOT NULL') AS definition, key_ordinal,
    CASE WHEN key_ordinal IS NOT NULL THEN if(is_descending, 'DESC', 'ASC') END AS key_direction,
    (SELECT first(compression_kind ORDER BY partition_number, index_no) FROM base_sizes s
        WHERE s.table_id = m.table_id) AS compression_kind
FROM members m JOIN fields USING (table_id)
