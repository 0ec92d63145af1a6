-- uses: dedup_films, page_dates
SELECT row_id, value_text, release_date FROM dedup_films LEFT JOIN page_dates USING (row_id)
