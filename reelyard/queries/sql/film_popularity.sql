-- uses: rated_films
SELECT kaggle_id, title, release_date, budget, revenue, rating_count, high_count, stars / rating_count AS mean_rating
FROM rated_films
