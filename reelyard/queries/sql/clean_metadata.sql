-- uses: validate_metadata
SELECT
    row_id,
    try_cast(id AS BIGINT) AS id,
    imdb_id, title, original_title, tagline, overview, original_language, belongs_to_collection, genres,
    spoken_languages, production_companies, production_countries,
    try_cast(budget AS BIGINT) AS budget,
    try_cast(revenue AS DOUBLE) AS revenue,
    try_cast(runtime AS DOUBLE) AS runtime,
    try_cast(popularity AS DOUBLE) AS popularity,
    try_cast(vote_average AS DOUBLE) AS vote_average,
    try_cast(vote_count AS BIGINT) AS vote_count,
    try_cast(release_date AS DATE) AS release_date,
    coalesce(video = 'True', false) AS video
FROM movie_metadata ANTI JOIN validate_metadata USING (row_id)
WHERE adult = 'False'
