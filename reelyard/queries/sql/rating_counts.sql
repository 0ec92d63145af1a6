-- uses: rating_value_counts
SELECT
    movie_id,
    max(rating_count) FILTER (rating = 0.5) AS "rating_0.5",
    max(rating_count) FILTER (rating = 1.0) AS "rating_1.0",
    max(rating_count) FILTER (rating = 1.5) AS "rating_1.5",
    max(rating_count) FILTER (rating = 2.0) AS "rating_2.0",
    max(rating_count) FILTER (rating = 2.5) AS "rating_2.5",
    max(rating_count) FILTER (rating = 3.0) AS "rating_3.0",
    max(rating_count) FILTER (rating = 3.5) AS "rating_3.5",
    max(rating_count) FILTER (rating = 4.0) AS "rating_4.0",
    max(rating_count) FILTER (rating = 4.5) AS "rating_4.5",
    max(rating_count) FILTER (rating = 5.0) AS "rating_5.0"
FROM rating_value_counts
GROUP BY movie_id
