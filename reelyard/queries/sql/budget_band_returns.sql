-- uses: film_popularity
SELECT
    CASE
        WHEN budget > 1e8 THEN 'over_100m'
        WHEN budget > 1e7 THEN 'up_to_100m'
        WHEN budget > 1e6 THEN 'up_to_10m'
        WHEN budget > 0 THEN 'up_to_1m'
        ELSE 'unknown'
    END AS budget_band,
    count(*) AS film_count,
    sum(film.rating_count)::BIGINT AS rating_count,
    sum(film.high_count)::BIGINT AS high_count,
    sum(film.high_count) / nullif(sum(film.rating_count), 0) AS high_share,
    count(*) FILTER (budget > 0 AND revenue > 0) AS known_count,
    median(revenue / nullif(budget, 0)) FILTER (budget > 0 AND revenue > 0) AS median_return
FROM film_popularity AS film
GROUP BY budget_band
