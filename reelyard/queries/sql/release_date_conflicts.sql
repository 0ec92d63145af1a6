-- uses: match_sources
SELECT row_id_kaggle, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
FROM match_sources
WHERE release_date_wiki > DATE '2005-01-01' AND release_date_kaggle < DATE '1955-01-01'
