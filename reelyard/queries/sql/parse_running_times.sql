-- uses: dedup_films, film_fields, running_time_parts
SELECT
    row_id,
    value_text,
    CASE WHEN row_id IN (SELECT row_id FROM film_fields WHERE attribute = 'Running time' AND kind != 'null')
        THEN coalesce(60 * hours + minutes_past_the_hour + minutes_alone, 0)
    END AS running_time
FROM dedup_films LEFT JOIN running_time_parts USING (row_id)
