SELECT
    user_id,
    movie_id,
    rating,
    CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(epoch_seconds * 1000000) END
        AS rated_at
FROM movie_ratings
