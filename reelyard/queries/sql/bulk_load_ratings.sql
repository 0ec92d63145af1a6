SELECT
    movie_id,
    count(*) AS stored_rows,
    count(user_id) AS with_user,
    sum(rating) AS rating_sum,
    min(epoch_seconds) AS first_epoch,
    max(epoch_seconds) AS last_epoch
FROM movie_ratings
GROUP BY movie_id
