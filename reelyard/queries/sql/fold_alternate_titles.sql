-- uses: attributes, select_film_records, title_labels
SELECT
    row_id,
    label,
    strings AS titles,
    (1 + count(*) FILTER (label IS NULL AND attribute != 'alt_titles') OVER (PARTITION BY row_id))::INT
        AS attribute_count
FROM attributes SEMI JOIN select_film_records USING (row_id) LEFT JOIN title_labels ON label = attribute
QUALIFY label IS NOT NULL
