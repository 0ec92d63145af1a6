-- uses: counted_ratings
SELECT movie_id, count(*) AS viewer_count, count(*) FILTER (rating >= 4) AS fan_count, avg(rating) AS mean_rating
FROM (
    FROM counted_ratings
    WHERE epoch_seconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC, rating DESC) = 1
)
GROUP BY movie_id
