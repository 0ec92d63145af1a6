-- uses: good_matches, film_fields
SELECT
    CASE
        WHEN coalesce(film_fields.kind, 'null') = 'null' THEN 'missing'
        WHEN film_fields.kind IN ('string', 'list') THEN film_fields.kind
        ELSE 'other'
    END AS kind,
    strings AS languages,
    count(*) AS pair_count
FROM good_matches LEFT JOIN film_fields ON row_id = row_id_wiki AND attribute = 'Language'
GROUP BY 1, 2
