-- uses: ranked_attributes, select_film_records, dedup_films, title_labels
WITH folded AS (
    SELECT
        row_id,
        CASE WHEN label IS NULL THEN unified ELSE 'alt_titles' END AS name,
        (label IS NOT NULL OR kind != 'null') AND row_id IN (SELECT row_id FROM dedup_films) AS counts
    FROM ranked_attributes JOIN select_film_records USING (row_id) LEFT JOIN title_labels ON label = attribute
    WHERE place = 1 AND attribute != 'imdb_id'
    UNION ALL
    SELECT row_id, 'imdb_id', imdb_id IS NOT NULL FROM dedup_films
),
filled AS (
    SELECT name, count(DISTINCT row_id) FILTER (counts) AS filled, (SELECT count(*) FROM dedup_films) AS films
    FROM folded
    GROUP BY name
)
SELECT name AS attribute, films, films - filled AS null_count, 10 * (films - filled) < 9 * films AS kept FROM filled
