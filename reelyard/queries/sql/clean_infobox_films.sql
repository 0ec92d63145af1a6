-- uses: pages, film_fields, parse_box_office, parse_budget, parse_release_dates, parse_running_times
WITH lists AS (
    SELECT
        row_id,
        first(strings) FILTER (attribute = 'Language') AS languages,
        first(strings) FILTER (attribute = 'Production company(s)') AS production_companies,
        first(strings) FILTER (attribute = 'Country') AS country,
        first(strings) FILTER (attribute = 'Distributor') AS distributor,
        first(strings) FILTER (attribute = 'Producer(s)') AS producers,
        first(strings) FILTER (attribute = 'Director') AS director,
        first(strings) FILTER (attribute = 'Starring') AS starring,
        first(strings) FILTER (attribute = 'Cinematography') AS cinematography,
        first(strings) FILTER (attribute = 'Editor(s)') AS editors,
        first(strings) FILTER (attribute = 'Writer(s)') AS writers,
        first(strings) FILTER (attribute = 'Composer(s)') AS composers,
        first(strings) FILTER (attribute = 'Based on') AS based_on
    FROM film_fields
    GROUP BY row_id
)
SELECT row_id, imdb_id, url, imdb_link, title, box_office, budget, release_date, running_time, lists.* EXCLUDE (row_id)
FROM pages
JOIN lists USING (row_id)
JOIN parse_box_office USING (row_id)
JOIN parse_budget USING (row_id)
JOIN parse_release_dates USING (row_id)
JOIN parse_running_times USING (row_id)
