-- uses: clean_infobox_films, dedup_films
SELECT row_id, film.imdb_id, film.title, box_office, budget, release_date, running_time, copies
FROM clean_infobox_films AS film JOIN dedup_films USING (row_id)
