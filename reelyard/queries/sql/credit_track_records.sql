-- uses: rated_films
WITH credited AS (
    SELECT DISTINCT credit_role, trim(unnest(names), ' ') AS person, kaggle_id, rating_count, high_count, stars
    FROM rated_films UNPIVOT (
        names FOR credit_role IN (director, writers, producers, starring, composers, cinematography, editors)
    )
)
SELECT
    credit_role,
    person,
    count(*) AS film_count,
    sum(credited.rating_count)::BIGINT AS rating_count,
    sum(credited.high_count)::BIGINT AS high_count,
    sum(stars) / sum(credited.rating_count) AS mean_rating,
    first(kaggle_id ORDER BY credited.high_count DESC, kaggle_id) AS top_kaggle_id
FROM credited
WHERE person != '' AND NOT starts_with(person, '(')
GROUP BY credit_role, person
