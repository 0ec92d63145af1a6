-- uses: pages
SELECT row_id, imdb_id, url, title, count(*) OVER (PARTITION BY imdb_id) AS copies
FROM pages
WHERE is_film
QUALIFY row_id = min(row_id) OVER (PARTITION BY imdb_id)
