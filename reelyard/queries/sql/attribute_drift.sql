-- uses: attributes, select_film_records, read_infobox_files, delivered_films
WITH counts AS (
    SELECT attribute, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM (
        SELECT attribute, false AS is_new FROM attributes JOIN select_film_records USING (row_id)
        UNION ALL
        SELECT attribute, true FROM read_infobox_files JOIN delivered_films USING (file_id, record_no)
    )
    GROUP BY attribute
)
SELECT
    *,
    old_count / (SELECT nullif(count(*), 0) FROM select_film_records) AS old_share,
    new_count / (SELECT nullif(count(*), 0) FROM delivered_films) AS new_share,
    CASE WHEN old_count = 0 THEN 'appeared' WHEN new_count = 0 THEN 'vanished' ELSE 'shared' END AS drift
FROM counts
