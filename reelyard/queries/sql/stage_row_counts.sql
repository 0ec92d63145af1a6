-- uses: pages, select_film_records, dedup_films, film_fields, clean_metadata, match_sources, good_matches
SELECT 'records' AS stage, count(*) AS row_count FROM infobox_records
UNION ALL SELECT 'with_director_and_link', count(*) FROM pages WHERE has_director AND has_link
UNION ALL SELECT 'film_records', count(*) FROM select_film_records
UNION ALL SELECT 'distinct_films', count(*) FROM dedup_films
UNION ALL SELECT 'with_box_office', count(*) FROM film_fields WHERE attribute = 'Box office' AND kind != 'null'
UNION ALL SELECT 'metadata_rows', count(*) FROM movie_metadata
UNION ALL SELECT 'non_adult', count(*) FROM movie_metadata WHERE adult = 'False'
UNION ALL SELECT 'typed_metadata', count(*) FROM clean_metadata
UNION ALL SELECT 'matched', count(*) FROM match_sources
UNION ALL SELECT 'movies', count(*) FROM good_matches
