-- uses: rated_films
WITH tagged AS (
    SELECT
        *,
        year(release_date)::INT AS release_year,
        unnest(list_distinct(regexp_extract_all(genres, $$'name': '([^']*)'$$, 1))) AS genre
    FROM rated_films
    WHERE release_date IS NOT NULL
)
SELECT
    genre,
    release_year,
    count(*) AS film_count,
    sum(tagged.rating_count)::BIGINT AS rating_count,
    sum(tagged.high_count)::BIGINT AS high_count,
    sum(stars) / sum(tagged.rating_count) AS mean_rating
FROM tagged
GROUP BY genre, ROLLUP (release_year)
