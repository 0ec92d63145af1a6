-- uses: read_rating_files
SELECT user_id, movie_id, rating, epoch_seconds
FROM (FROM movie_ratings UNION ALL BY NAME FROM read_rating_files)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND epoch_seconds IS NOT NULL
    AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC, rating DESC) = 1
