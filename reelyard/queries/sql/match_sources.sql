-- uses: clean_infobox_films, clean_metadata
SELECT
    listed.row_id AS row_id_kaggle,
    film.row_id AS row_id_wiki,
    film.imdb_id,
    id,
    film.title AS title_wiki,
    listed.title AS title_kaggle,
    running_time,
    runtime,
    film.budget AS budget_wiki,
    listed.budget AS budget_kaggle,
    box_office,
    revenue,
    film.release_date AS release_date_wiki,
    listed.release_date AS release_date_kaggle
FROM clean_infobox_films AS film JOIN clean_metadata AS listed ON film.imdb_id IS NOT DISTINCT FROM listed.imdb_id
