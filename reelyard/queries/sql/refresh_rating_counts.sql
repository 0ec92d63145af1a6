-- uses: read_rating_files
SELECT movie_id, rating, count(user_id) AS rating_count, count(user_id) FILTER (file_id IS NOT NULL) AS added
FROM (
    FROM movie_ratings
    UNION ALL BY NAME
    FROM read_rating_files WHERE file_id IN (SELECT min(file_id) FROM rating_files GROUP BY file_name)
)
WHERE movie_id IS NOT NULL AND NOT isnan(rating)
GROUP BY movie_id, rating
