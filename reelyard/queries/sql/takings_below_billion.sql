-- uses: match_sources
SELECT row_id_kaggle, imdb_id, box_office, coalesce(revenue, 0) AS revenue FROM match_sources WHERE box_office < 1e9
