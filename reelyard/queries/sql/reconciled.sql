-- The columns of the movies table, followed by the catalogue row's number and its video flag.
-- uses: good_matches, clean_infobox_films, clean_metadata
SELECT
    film.imdb_id,
    listed.id AS kaggle_id,
    listed.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url,
    imdb_link,
    CASE WHEN listed.runtime = 0 THEN film.running_time ELSE listed.runtime END AS runtime,
    CASE WHEN listed.budget = 0 THEN film.budget ELSE listed.budget END AS budget,
    CASE WHEN listed.revenue = 0 THEN film.box_office ELSE listed.revenue END AS revenue,
    listed.release_date, popularity, vote_average, vote_count, genres, original_language, overview, spoken_languages,
    country, listed.production_companies, production_countries, distributor, producers, director, starring,
    cinematography, editors, writers, composers, based_on,
    row_id_kaggle, video
FROM good_matches
JOIN clean_infobox_films AS film ON film.row_id = row_id_wiki
JOIN clean_metadata AS listed ON listed.row_id = row_id_kaggle
