-- uses: dedup_films, delivered_films
SELECT imdb_id, row_id, file_id, record_no, url, title
FROM (FROM dedup_films UNION ALL BY NAME FROM delivered_films)
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY row_id NULLS LAST, file_id, record_no) = 1
