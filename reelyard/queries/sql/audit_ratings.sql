WITH judged AS (
    SELECT CASE
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN movie_id IS NULL THEN 'missing_movie'
        WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
        WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
        WHEN epoch_seconds IS NULL THEN 'missing_time'
        WHEN row_number() OVER (PARTITION BY user_id, movie_id, rating, epoch_seconds) > 1 THEN 'repeated'
        ELSE 'valid'
    END AS given
    FROM movie_ratings
),
verdicts AS (
    SELECT unnest(['missing_user', 'missing_movie', 'missing_rating', 'off_scale', 'missing_time', 'repeated', 'valid'])
        AS verdict
)
SELECT verdict, count(given) AS row_count FROM verdicts LEFT JOIN judged ON given = verdict GROUP BY verdict
