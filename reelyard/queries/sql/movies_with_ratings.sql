-- uses: build_movies, rating_counts
SELECT build_movies.*, coalesce(COLUMNS('^rating_.*'), 0) AS '\0'
FROM build_movies LEFT JOIN rating_counts ON movie_id = kaggle_id
