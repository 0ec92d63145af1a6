-- uses: film_popularity, counted_ratings
WITH aged AS (
    SELECT kaggle_id, release_date, epoch_seconds::HUGEINT - 86400 * (release_date - DATE '1970-01-01') AS age
    FROM film_popularity LEFT JOIN counted_ratings ON movie_id = kaggle_id AND rating >= 4
    WHERE release_date IS NOT NULL
)
SELECT
    kaggle_id,
    release_date,
    count(*) FILTER (age < 0) AS high_before_release,
    count(*) FILTER (age >= 0 AND age < 30 * 86400) AS high_30_days,
    count(*) FILTER (age >= 0 AND age < 90 * 86400) AS high_90_days,
    count(*) FILTER (age >= 0 AND age < 365 * 86400) AS high_365_days,
    count(*) FILTER (age >= 0) AS high_since_release
FROM aged
GROUP BY kaggle_id, release_date
