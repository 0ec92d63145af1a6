-- uses: good_matches, clean_infobox_films, clean_metadata
WITH pairs AS (
    SELECT
        row_id_kaggle,
        film.imdb_id,
        film.production_companies AS companies_wiki,
        listed.production_companies AS companies_kaggle
    FROM good_matches
    JOIN clean_infobox_films AS film ON film.row_id = row_id_wiki
    JOIN clean_metadata AS listed ON listed.row_id = row_id_kaggle
),
names AS (
    SELECT row_id_kaggle, trim(written, ' ') AS company, bool_or(is_wiki) AS in_wiki, bool_or(NOT is_wiki) AS in_kaggle
    FROM (
        SELECT row_id_kaggle, unnest(companies_wiki) AS written, true AS is_wiki FROM pairs
        UNION ALL
        SELECT
            row_id_kaggle, unnest(regexp_extract_all(companies_kaggle, $$'name': ('[^']*'|"[^"]*")$$, 1))[2:-2], false
        FROM pairs
    )
    WHERE company != ''
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN wiki_count + kaggle_count = 0 THEN 'neither'
        WHEN kaggle_count = 0 THEN 'infobox_only'
        WHEN wiki_count = 0 THEN 'metadata_only'
        WHEN wiki_count + kaggle_count = 2 * shared_count THEN 'same'
        WHEN shared_count > 0 THEN 'overlap'
        ELSE 'disjoint'
    END AS agreement
FROM (
    SELECT
        pairs.*,
        count(*) FILTER (in_wiki)::INT AS wiki_count,
        count(*) FILTER (in_kaggle)::INT AS kaggle_count,
        count(*) FILTER (in_wiki AND in_kaggle)::INT AS shared_count
    FROM pairs LEFT JOIN names USING (row_id_kaggle)
    GROUP BY ALL
)
