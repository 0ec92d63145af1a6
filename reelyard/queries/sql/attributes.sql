-- One row per scraped record and attribute. Text that is no JSON object has no attributes.
SELECT
    row_id,
    key AS attribute,
    value,
    CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS kind,
    CASE json_type(value)
        WHEN 'VARCHAR' THEN [value ->> '$']
        WHEN 'ARRAY' THEN [(item ->> '$') FOR item IN json_extract(value, '$[*]') IF json_type(item) = 'VARCHAR']
    END AS strings,
    CASE WHEN strings IS NOT NULL THEN coalesce(array_to_string(strings, ' '), '') END AS value_text
FROM
    (SELECT row_id, try_cast(attrs_json AS JSON) AS document FROM infobox_records),
    json_each(CASE WHEN json_type(document) = 'OBJECT' THEN document END)
