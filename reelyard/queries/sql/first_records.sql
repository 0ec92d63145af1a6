SELECT * FROM infobox_records ORDER BY row_id LIMIT 5
