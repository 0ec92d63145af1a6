-- The ratings that have a viewer and a film and lie on the scale.
SELECT *
FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
