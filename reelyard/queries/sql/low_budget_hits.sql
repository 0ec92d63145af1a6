-- uses: film_popularity
SELECT
    year(release_date)::INT AS release_year,
    row_number() OVER (PARTITION BY year(release_date) ORDER BY high_count DESC, kaggle_id)::INT AS year_rank,
    kaggle_id, title, budget, high_count, mean_rating
FROM film_popularity
WHERE release_date IS NOT NULL AND budget > 0 AND budget <= 1e7 AND high_count >= 1
QUALIFY year_rank <= 10
