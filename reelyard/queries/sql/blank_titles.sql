-- uses: match_sources
SELECT row_id_kaggle, imdb_id, id, title_wiki, title_kaggle FROM match_sources WHERE coalesce(title_kaggle, '') = ''
