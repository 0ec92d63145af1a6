-- uses: rated_films, counted_ratings
WITH films AS (FROM rated_films WHERE release_date IS NOT NULL),
credited AS (
    FROM (
        SELECT DISTINCT kaggle_id, release_date, trim(unnest(names), ' ') AS person
        FROM films UNPIVOT (
            names FOR credit_role IN (director, writers, producers, starring, composers, cinematography, editors)
        )
    )
    WHERE person != '' AND NOT starts_with(person, '(')
),
links AS (
    SELECT later.kaggle_id, later.release_date, person, earlier.kaggle_id AS movie_id
    FROM credited AS later JOIN credited AS earlier USING (person)
    WHERE earlier.release_date < later.release_date
),
known AS (
    SELECT kaggle_id, count(*) AS ratings, count(*) FILTER (rating >= 4) AS high, avg(rating) AS known_mean
    FROM (SELECT DISTINCT kaggle_id, release_date, movie_id FROM links) JOIN counted_ratings USING (movie_id)
    WHERE epoch_seconds < 86400 * (release_date - DATE '1970-01-01')
    GROUP BY kaggle_id
)
SELECT
    kaggle_id,
    release_date,
    (SELECT count(*) FROM credited WHERE credited.kaggle_id = films.kaggle_id)::INT AS team_size,
    (SELECT count(DISTINCT person) FROM links WHERE links.kaggle_id = films.kaggle_id)::INT AS experienced_count,
    (SELECT count(DISTINCT movie_id) FROM links WHERE links.kaggle_id = films.kaggle_id) AS earlier_films,
    coalesce(ratings, 0) AS known_ratings,
    coalesce(high, 0) AS known_high,
    known_mean
FROM films LEFT JOIN known USING (kaggle_id)
