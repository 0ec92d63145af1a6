SELECT * FROM movie_metadata ORDER BY row_id DESC LIMIT 5
