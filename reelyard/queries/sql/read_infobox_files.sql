-- uses: delivered_records
SELECT
    file_id,
    record_no,
    key AS attribute,
    CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS kind,
    CASE json_type(value)
        WHEN 'VARCHAR' THEN [value ->> '$']
        WHEN 'ARRAY' THEN [(item ->> '$') FOR item IN json_extract(value, '$[*]') IF json_type(item) = 'VARCHAR']
    END AS strings
FROM delivered_records, json_each(document)
